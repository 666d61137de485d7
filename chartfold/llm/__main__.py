"""Run a corpus job from the command line: ``python -m chartfold.llm JOB --source FOLDER``."""

from chartfold.cli import main
from chartfold.llm import jobs

raise SystemExit(main(modules=[jobs]))
