"""Command-line entry point: ``python -m tickloom.llm JOB DATA_DIR [options]``."""

from tickloom import cli
from tickloom.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.get_module_commands(jobs))
