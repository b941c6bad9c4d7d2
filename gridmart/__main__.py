"""CLI entry point for ``python -m gridmart``."""

from gridmart.cli import main

if __name__ == "__main__":
    main()
