"""Entry point for ``python -m millwatch``."""

from millwatch.cli import main

if __name__ == "__main__":
    main()
