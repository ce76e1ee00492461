from helpers import duck, sf001, spark

__all__ = ["duck", "sf001", "spark"]
