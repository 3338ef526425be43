"""Build, publish, audit and maintain a postal-code dimension on Spark."""

__version__ = "0.1.0"
