"""Run a corpus command: `python -m tidemill.llm --help`."""

from tidemill.llm.commands import main

if __name__ == "__main__":
    main()
