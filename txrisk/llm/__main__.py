"""Run a corpus job from the command line."""

from txrisk.cli import main
from txrisk.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
