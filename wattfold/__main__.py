"""Entry point for `python -m wattfold` and for spark-submit."""

from wattfold.cli import main

if __name__ == "__main__":
    main()
