"""Parsing of ISO-8601 change times in the article feed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, 'T' or one blank, hh:mm:ss, optional fraction, then 'Z',
# a +hh:mm / -hh:mm offset, or nothing (read as UTC).
ISO_TIMESTAMP = (r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?"
                 r"(Z|[+-]\d{2}:\d{2})?\z")


def parse_iso_timestamp(text: Column) -> Column:
    """The instant written in ``text``, or null when it does not match the form above."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, ISO_TIMESTAMP, i)

    digits = F.regexp_replace(part(7), r"^\.", "")
    micros = F.rpad(F.substring(digits, 1, 6), 6, "0")
    seconds = F.concat(part(6), F.lit("."), micros).cast("decimal(16,6)")
    zone = part(8)
    zone = F.when((zone == "") | (zone == "Z"), F.lit("UTC")).otherwise(zone)
    made = F.try_make_timestamp(part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
                                part(4).cast("int"), part(5).cast("int"), seconds, zone)
    return F.when(text.rlike(ISO_TIMESTAMP), made)
