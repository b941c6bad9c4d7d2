"""Entry point for the corpus jobs: ``python -m gridmart.llm <command> ...``."""

from gridmart.llm.cli import main

if __name__ == "__main__":
    main()
