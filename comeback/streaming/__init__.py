"""Streaming tables that update incrementally as files arrive, handling late and out-of-order data."""
