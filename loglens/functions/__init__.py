"""Column expressions: line grammar, lenient dates, content keys and cell bytes."""

from loglens.functions.parse import (
    DATE_TEXT_PATTERN,
    LOG_LINE_PARTS,
    LOG_LINE_PATTERN,
    MILLIS_PER_DAY,
    MONTH_NAMES,
    PATH_SEGMENT_PATTERN,
    STATUS_PATTERN,
    epoch_millis,
    matched_beginning,
    matches_log_form,
    month_number,
    path_segment,
    status_class,
    with_local_millis,
    with_log_fields,
)
from loglens.functions.text import (
    fold_case,
    with_java_double_text,
    key_hex,
    ntz_literal,
    row_key,
    strip_bom,
    utf8_text,
)

__all__ = [
    "DATE_TEXT_PATTERN",
    "LOG_LINE_PARTS",
    "LOG_LINE_PATTERN",
    "MILLIS_PER_DAY",
    "MONTH_NAMES",
    "PATH_SEGMENT_PATTERN",
    "STATUS_PATTERN",
    "epoch_millis",
    "fold_case",
    "with_java_double_text",
    "key_hex",
    "ntz_literal",
    "matched_beginning",
    "matches_log_form",
    "with_local_millis",
    "with_log_fields",
    "month_number",
    "path_segment",
    "status_class",
    "row_key",
    "strip_bom",
    "utf8_text",
]
