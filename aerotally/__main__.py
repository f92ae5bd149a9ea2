"""Entry point for ``python -m aerotally``."""

from aerotally.cli import main

if __name__ == "__main__":
    main()
