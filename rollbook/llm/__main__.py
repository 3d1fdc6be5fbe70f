"""CLI entry point for corpus reports: ``python -m rollbook.llm <report> --data-dir ...``."""

from rollbook.cli import main
from rollbook.llm import queries

REPORTS = (
    queries.page_texts,
    queries.document_quality,
    queries.document_toxicity,
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.source_mix,
)

if __name__ == "__main__":
    main(jobs={report.__name__: report for report in REPORTS})
