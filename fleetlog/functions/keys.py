"""History row keys: day salt, salt label, short digests and key bounds.

A history row key is ``label(event date) + digest8(business id + instruction)
+ epoch seconds (10 digits) + digest8(data code)``.  The salt is the Java
``String.hashCode`` of the ``yyyy-MM-dd`` date text, taken modulo 30 with the
sign of the hash, so it lies in -29..29.  Readers and writers share the rule, so
keys stay compatible with an existing key-ordered store.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlog.functions.times import epoch_seconds, epoch_text, utc_date

SALT_BUCKETS = 30
DATE_TEXT_LENGTH = 10
DIGEST_LENGTH = 8
TWO_32 = 1 << 32
TWO_31 = 1 << 31


def date_text(date: Column) -> Column:
    """A DATE as ``yyyy-MM-dd`` text (session-zone independent)."""
    return F.date_format(date, "yyyy-MM-dd")


def day_hash(date: Column) -> Column:
    """32-bit Java string hash of a DATE's ``yyyy-MM-dd`` text, as INT.

    The text has digits at fixed places and ``-`` at places 4 and 7, so
    ``sum(code(c_i) * 31^(9-i))`` is plain arithmetic on the year, month and day
    digits (code of a digit is 48 + digit).  The sum is exact in BIGINT and the
    expression stays small and inside whole-stage code generation.
    """
    year, month, day = F.year(date), F.month(date), F.dayofmonth(date)
    digits = {
        0: F.floor(year / 1000) % 10,
        1: F.floor(year / 100) % 10,
        2: F.floor(year / 10) % 10,
        3: year % 10,
        5: F.floor(month / 10),
        6: month % 10,
        8: F.floor(day / 10),
        9: day % 10,
    }
    dash = ord("-")
    zero = ord("0")
    constant = sum(
        (dash if i in (4, 7) else zero) * 31 ** (DATE_TEXT_LENGTH - 1 - i) for i in range(DATE_TEXT_LENGTH)
    )
    total = F.lit(constant).cast("bigint")
    for i, digit in digits.items():
        total = total + digit.cast("bigint") * F.lit(31 ** (DATE_TEXT_LENGTH - 1 - i))
    wrapped = F.pmod(total + F.lit(TWO_31), F.lit(TWO_32)) - F.lit(TWO_31)
    return wrapped.cast("int")


def signed_salt(hash_value: Column) -> Column:
    """Remainder by 30 with the sign of the hash (-29..29), as Java's ``%``."""
    return hash_value % F.lit(SALT_BUCKETS)


def unsigned_salt(hash_value: Column) -> Column:
    """Non-negative remainder by 30 (0..29)."""
    return F.pmod(hash_value, F.lit(SALT_BUCKETS))


def _label_text(salt: int) -> str:
    text = str(salt)
    if len(text) >= 3:
        return "0error|"
    return text.rjust(3, "0") + "|"


# Labels of the salts -29..29 in order, from the padding rule above:
# the salt's text padded with zeros on the left to three characters, then "|";
# text that is already three characters long (-29..-10) gives "0error|".
SALT_LABELS = [_label_text(s) for s in range(-(SALT_BUCKETS - 1), SALT_BUCKETS)]


def salt_label(salt: Column) -> Column:
    """Key label of a salt in -29..29: ``00n|``, ``0nn|``, ``0-n|`` or ``0error|``.

    A lookup in the 59-entry label list keeps the expression to one reference
    of the salt, which matters because keys are inlined into pushed filters.
    """
    return F.element_at(F.array(*[F.lit(x) for x in SALT_LABELS]), salt + F.lit(SALT_BUCKETS))


def date_label(date: Column, signed: bool = True) -> Column:
    """Key label of a DATE.

    ``signed`` (the default) keeps the signed salt, so keys stay compatible
    with an existing store; ``signed=False`` uses the remainder 0..29 and
    never produces the ``0error|`` or ``0-n|`` labels.
    """
    h = day_hash(date)
    return salt_label(signed_salt(h) if signed else unsigned_salt(h))


def digest(text: Column, length: int = DIGEST_LENGTH) -> Column:
    """First ``length`` lower-case hex digits of the MD5 of the UTF-8 text."""
    return F.substring(F.md5(text), 1, length)


def digest8(text: Column) -> Column:
    """First 8 lower-case hex digits of the MD5 of the UTF-8 text."""
    return digest(text, DIGEST_LENGTH)


def entity_digest(business_sys_id: Column, instruction_type: Column) -> Column:
    """Digest of the business id and instruction joined without separator."""
    return digest8(F.concat(business_sys_id, instruction_type))


def row_key(
    business_sys_id: Column, instruction_type: Column, event_time: Column, data_code: Column, signed: bool = True
) -> Column:
    """The composite history row key; NULL when any part is NULL."""
    return F.concat(
        date_label(utc_date(event_time), signed),
        entity_digest(business_sys_id, instruction_type),
        epoch_text(epoch_seconds(event_time)),
        digest8(data_code),
    )


def key_prefix(business_sys_id: Column, instruction_type: Column, day: Column, signed: bool = True) -> Column:
    """Label of ``day`` followed by the entity digest: the scan prefix of a lookup."""
    return F.concat(date_label(day, signed), entity_digest(business_sys_id, instruction_type))


def row_key_prefix(key: Column) -> Column:
    """The label and entity digest of a row key (all but the last 18 characters)."""
    return F.substring(key, F.lit(1), F.length(key) - F.lit(10 + DIGEST_LENGTH))


def row_key_seconds(key: Column) -> Column:
    """The 10-digit epoch-seconds part of a row key, as BIGINT."""
    return F.substring(key, F.length(key) - F.lit(10 + DIGEST_LENGTH - 1), F.lit(10)).cast("bigint")
