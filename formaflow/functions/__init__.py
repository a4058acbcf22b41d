"""Column expressions: built-in Spark functions only, so they stay in codegen."""

from formaflow.functions.columns import (
    blank_to_null, email_digest, plain_int, quarter_end, quarter_start,
    registration_number, strict_date, strip_unicode, word_array,
)
