"""Make the shared fixtures available."""

from conftest_library import spark

__all__ = ["spark"]
