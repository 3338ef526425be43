"""Entry point for `python -m postalmill` and `spark-submit`."""

from postalmill.cli import main

if __name__ == "__main__":
    main()
