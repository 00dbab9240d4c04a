"""Entry point for `python -m podiumflow` and `spark-submit`."""

from podiumflow.cli import main

if __name__ == "__main__":
    main()
