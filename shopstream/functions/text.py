"""Normalisation of referrers and mail addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def referrer_host(referrer: Column) -> Column:
    """Lower-case, trim blanks, drop one leading 'www.' and trailing '/' characters.

    'WWW.Shop.Example/' and 'shop.example' give the same host; null stays null.
    """
    host = F.lower(F.trim(referrer))
    host = F.regexp_replace(host, r"^www\.", "")
    return F.regexp_replace(host, r"/+$", "")


def normalised_mail(mail: Column) -> Column:
    """Mail trimmed of surrounding blanks and lower-cased."""
    return F.lower(F.trim(mail))


def mail_domain(mail: Column) -> Column:
    """Part after the last '@', trimmed and lower-cased; null without an '@'."""
    at = F.locate("@", F.reverse(mail))
    return F.when(at > 0, F.lower(F.trim(F.substring_index(mail, "@", -1))))
