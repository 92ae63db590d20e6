"""Apply one operator to a corpus: `python -m lendlake.llm <job> <source> [options]`."""

from lendlake.cli import main
from lendlake.llm import queries

if __name__ == "__main__":
    main(modules=[queries], program="lendlake.llm")
