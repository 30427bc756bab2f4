"""Entry point for ``python -m comeback``."""

from comeback.cli import main

if __name__ == "__main__":
    main()
