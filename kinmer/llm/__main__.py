"""Command-line entry point for the corpus jobs: `python -m kinmer.llm JOB ...`."""

from kinmer.__main__ import main
from kinmer.llm import (
    archives,
    collocations,
    decontamination,
    duplicates,
    layout,
    privacy,
    quality,
    token_files,
    toxicity,
    urls,
    whitening,
)

JOB_MODULES = (
    archives,
    urls,
    toxicity,
    quality,
    duplicates,
    decontamination,
    privacy,
    collocations,
    whitening,
    layout,
    token_files,
)

if __name__ == "__main__":
    main(modules=JOB_MODULES)
