"""Command-line interface: ``python -m moodtape.llm JOB DATA_DIR [--output FOLDER]``."""

from moodtape import cli
from moodtape.llm import jobs

if __name__ == "__main__":
    cli.main(modules=[jobs])
