"""CLI entry point for the corpus jobs: ``python -m sportello.llm JOB --source FOLDER``."""

from sportello.cli import main
from sportello.llm.decontamination import run_contamination_report
from sportello.llm.embeddings import run_embedding_groups
from sportello.llm.language import run_language_id
from sportello.llm.mixing import run_source_mix
from sportello.llm.repeats import run_repeat_removal
from sportello.llm.simhash import run_simhash_groups
from sportello.llm.token_counts import run_token_counts
from sportello.llm.token_files import run_token_files
from sportello.llm.toxicity import run_toxicity_scores
from sportello.llm.warc import run_warc_archive

JOBS = (
    run_language_id,
    run_toxicity_scores,
    run_simhash_groups,
    run_embedding_groups,
    run_repeat_removal,
    run_contamination_report,
    run_source_mix,
    run_token_counts,
    run_token_files,
    run_warc_archive,
)

if __name__ == "__main__":
    main(jobs={job.__name__.removeprefix("run_"): job for job in JOBS})
