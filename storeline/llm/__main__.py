"""Run a corpus job from the command line: ``python -m storeline.llm JOB --data FOLDER``."""

from storeline.cli import jobs_in, main
from storeline.llm import jobs

if __name__ == "__main__":
    main(jobs=jobs_in(jobs))
