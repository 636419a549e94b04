"""Entry point for `python -m spyhop` and for spark-submit."""

from spyhop.cli import main

if __name__ == "__main__":
    main()
