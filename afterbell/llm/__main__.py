"""The command line of the corpus jobs: ``python -m afterbell.llm JOB DATA_DIR [options]``."""

from afterbell.cli import main
from afterbell.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
