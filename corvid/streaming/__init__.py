"""Structured Streaming jobs that keep a result table current as input files arrive.

Every job reads a folder as a file stream, keeps its running state in a
checkpoint folder, and writes each micro-batch's changed result rows to a
change-log table (:mod:`corvid.streaming.changelog`). A restarted job resumes
from the checkpoint, so no input file is counted twice, and a re-run of a
micro-batch rewrites the same change-log folder, so the table stays exact.
"""

from corvid.streaming.changelog import read_changelog_table
from corvid.streaming.jobs import (
    hourly_page_stream,
    monthly_summary_stream,
    word_count_stream,
)

__all__ = ["read_changelog_table", "hourly_page_stream", "monthly_summary_stream", "word_count_stream"]
