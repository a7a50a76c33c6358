"""Fixtures shared by the library tests (defined in conftest_library)."""

from conftest_library import odd, sf0001, sf001, spark

__all__ = ["odd", "sf0001", "sf001", "spark"]
