"""Entry point for ``python -m comeback.llm``."""

from comeback.cli import main
from comeback.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs], program="comeback.llm")
