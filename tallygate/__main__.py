"""Entry point for `python -m tallygate` and spark-submit."""

from tallygate.cli import main

if __name__ == "__main__":
    main()
