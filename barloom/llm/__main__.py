"""Run a text job from the command line: ``python -m barloom.llm --help``."""

from barloom.cli import main
from barloom.llm.queries import JOBS

main(jobs=JOBS)
