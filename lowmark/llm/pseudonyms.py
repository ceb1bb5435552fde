"""Format-preserving pseudonymization of PII, such as personal identifiers and dates.

Each value is matched by regex, validated, and mapped through a keyed permutation of all valid
values of its kind. Equal values get the same pseudonym across documents regardless of punctuation,
and distinct values never collide. No mapping table or shuffle is needed. Anyone with the key can
reverse the mapping, so the key must be protected like the data itself.

| Kind | Validation | Preserved |
| --- | --- | --- |
| ``email`` | Domain contains a dot | Top-level domain and digit positions |
| ``iban`` | Correct check digits | Country code; check digits are recomputed |
| ``card`` | Passes the Luhn check | First digit; the check digit is recomputed |
| ``ssn`` | Area, group and serial are in issuable ranges | Validity |
| ``date`` | Calendar date from 1900 to 2099 | Date format |
| ``ipv4`` | Four octets up to 255 | Digit count of each octet |
| ``ipv6`` | Global address | First group, and digit count of the other groups |
| ``phone`` | North American, or ``+`` and 8 to 15 digits | A leading 1, or else the first two digits |
"""

import re
import string
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from ipaddress import IPv6Address
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowmark.llm.feistel import FeistelCipher
from lowmark.llm.texts import apply_text_udf

# English month names in calendar order.
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]

# Country codes grouped by IBAN length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Scripts with no space between words and numbers: Thai, Lao, Burmese, Khmer and CJK.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\ud7ff\U00020000-\U0003ffff]"
)

_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_OCTETS_BY_DIGITS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_ACCENTED_LETTERS = "".join(
    letter for letter in map(chr, range(0xE0, 0xFF)) if letter.isalpha()
)
_ALPHABET_BY_SYMBOL = {
    symbol: alphabet
    for alphabet in (string.digits, string.ascii_lowercase, _ACCENTED_LETTERS)
    for symbol in alphabet + alphabet.upper()
}

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]
)
_PSEUDONYMIZED_TYPE = pa.struct(
    [("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE))]
)


def pseudonymize(docs: DataFrame, key: bytes, inverse: bool = False) -> DataFrame:
    """Pseudonymize ``text`` and add ``spans``: each pseudonym's kind, start and length.

    Spans are measured in code points. Set ``inverse`` to restore the original values. A restored
    date may be padded or abbreviated differently, since a pseudonym such as "12 May" does not
    reveal the original format.

    Null and empty texts are unchanged and have no spans. Each row is processed independently,
    regardless of its id or length. Other columns are preserved, except that an existing ``spans``
    column is overwritten.
    """
    result_col = apply_text_udf(
        partial(rewrite, cipher=FeistelCipher(key, inverse)),
        _PSEUDONYMIZED_TYPE,
        "text",
    )
    return docs.withColumn("spans", result_col).withColumns(
        {
            "text": F.when(F.col("text").isNotNull(), F.col("spans.text")),
            "spans": F.col("spans.spans"),
        }
    )


def rewrite(text: str, cipher: FeistelCipher) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and its spans. Matches that fail validation are unchanged."""
    parts = []
    spans = []
    last_end = 0
    length_delta = 0
    search_from = 0
    pattern = _WITH_EMAIL if "@" in text else _WITHOUT_EMAIL
    search_text = _UNSPACED_SCRIPT_PATTERN.sub("\n", text)
    while match := pattern.search(search_text, max(last_end, search_from)):
        # A valid value may start inside a match that fails validation.
        search_from = match.start() + 1
        kind, _, replace = _PII_FORMATS[int(match.lastgroup.removeprefix("format"))]
        if pseudonym := replace(match[0], cipher):
            parts += [text[last_end : match.start()], pseudonym]
            spans.append((kind, match.start() + length_delta, len(pseudonym)))
            last_end = match.end()
            length_delta = length_delta + len(pseudonym) - len(match[0])
    return "".join([*parts, text[last_end:]]), spans


def _permute_choices(
    values: Sequence, domains: Sequence, tweak: str, cipher: FeistelCipher
) -> list:
    """Encode one value per domain as a mixed-radix integer, permute it, and decode the result."""
    rank = 0
    for value, domain in zip(values, domains):
        rank = rank * len(domain) + domain.index(value)
    rank = cipher.permute(rank, prod(map(len, domains)), tweak)
    permuted = []
    for domain in reversed(domains):
        rank, index = divmod(rank, len(domain))
        permuted.append(domain[index])
    return permuted[::-1]


def _extract_symbols(value: str) -> str:
    return "".join(filter(_ALPHABET_BY_SYMBOL.__contains__, value)).lower()


def _permute_symbols(symbols: str, tweak: str, cipher: FeistelCipher) -> str:
    alphabets = [_ALPHABET_BY_SYMBOL[symbol] for symbol in symbols]
    return "".join(_permute_choices(symbols, alphabets, tweak, cipher))


def _apply_original_format(value: str, symbols: str) -> str:
    """Substitute ``symbols`` into ``value``, preserving its punctuation and case."""
    new_symbols = iter(symbols)
    replaced = (
        next(new_symbols) if old in _ALPHABET_BY_SYMBOL else old for old in value
    )
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(value, replaced)
    )


def _pseudonymize_email(value: str, cipher: FeistelCipher) -> str:
    mailbox, _, domain = value.partition("@")
    host, _, tld = domain.rpartition(".")
    new_mailbox = _apply_original_format(
        mailbox, _permute_symbols(_extract_symbols(mailbox), "mailbox", cipher)
    )
    new_host = _apply_original_format(
        host, _permute_symbols(_extract_symbols(host), "host", cipher)
    )
    return f"{new_mailbox}@{new_host}.{tld}"


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _pseudonymize_iban(value: str, cipher: FeistelCipher) -> str | None:
    symbols = _extract_symbols(value)
    country = symbols[:2]
    check_digits = symbols[2:4]
    account = symbols[4:]
    if len(account) < 11 or check_digits != _iban_check_digits(country, account):
        return None
    account = _permute_symbols(account, f"iban {country}", cipher)
    return _apply_original_format(
        value, country + _iban_check_digits(country, account) + account
    )


def _luhn_check_digit(digits: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits)))
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _pseudonymize_card(value: str, cipher: FeistelCipher) -> str | None:
    digits = _extract_symbols(value)
    if digits[-1] != _luhn_check_digit(digits[:-1]):
        return None
    payload = digits[0] + _permute_symbols(digits[1:-1], f"card {digits[0]}", cipher)
    return _apply_original_format(value, payload + _luhn_check_digit(payload))


def _pseudonymize_ssn(value: str, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if any(part not in allowed for part, allowed in zip(parts, _SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(
        *_permute_choices(parts, _SSN_PARTS, "ssn", cipher)
    )


def _pseudonymize_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    parts = value.split(".")
    octets = list(map(int, parts))
    ranges = [_OCTETS_BY_DIGITS[len(part)] for part in parts]
    if any(octet not in allowed for octet, allowed in zip(octets, ranges)):
        return None
    return ".".join(map(str, _permute_choices(octets, ranges, "ipv4", cipher)))


def _pseudonymize_ipv6(value: str, cipher: FeistelCipher) -> str | None:
    """Preserve leading zeros and zero groups, so compressed and expanded forms stay equivalent."""
    try:
        IPv6Address(value)
    except ValueError:
        return None
    prefix, rest = value[:4], value[4:]
    significant_pattern = re.compile("[^0:][^:]*")
    groups = significant_pattern.findall(rest)
    if not groups:
        return None
    ranges = [range(16 ** (len(group) - 1), 16 ** len(group)) for group in groups]
    new_groups = iter(
        _permute_choices([int(group, 16) for group in groups], ranges, "ipv6", cipher)
    )
    hex_format = "X" if value.isupper() else "x"
    return prefix + significant_pattern.sub(
        lambda _: format(next(new_groups), hex_format), rest
    )


def _pseudonymize_phone(value: str, cipher: FeistelCipher) -> str | None:
    digits = _extract_symbols(value)
    if not 8 <= len(digits) <= 15:
        return None
    is_international = value.startswith("+") and not value.startswith("+1")
    prefix_len = 2 if is_international else len(digits) - 10
    return _apply_original_format(
        value,
        digits[:prefix_len] + _permute_symbols(digits[prefix_len:], "phone", cipher),
    )


def _pseudonymize_date(
    order: str, value: str, cipher: FeistelCipher, least_day: int = 1
) -> str | None:
    """Pseudonymize a date whose fields appear in the given ``order``, such as ``"ymd"``."""
    fields = dict(zip(order, re.findall(r"\w+", value)))
    has_month_name = fields["m"].isalpha()
    month = (
        _SHORT_MONTHS.index(fields["m"][:3]) + 1 if has_month_name else int(fields["m"])
    )
    try:
        date_index = _DATE_ORDINALS.index(
            date(int(fields["y"]), month, int(fields["d"])).toordinal()
        )
    except ValueError:
        return None
    date_index = cipher.permute(
        date_index,
        len(_DATE_ORDINALS),
        "date",
        lambda n: date.fromordinal(_DATE_ORDINALS[n]).day >= least_day,
    )
    new_date = date.fromordinal(_DATE_ORDINALS[date_index])
    width = 1 if has_month_name else min(len(fields["m"]), len(fields["d"]))
    month_names = (
        _MONTHS if fields["m"] in _MONTHS and "." not in value else _SHORT_MONTHS
    )
    month = (
        month_names[new_date.month - 1]
        if has_month_name
        else f"{new_date.month:0{width}}"
    )
    new_fields = map(
        {"y": str(new_date.year), "m": month, "d": f"{new_date.day:0{width}}"}.get,
        order,
    )
    return re.sub(r"\w+", lambda _: next(new_fields), value)


def _pseudonymize_slash_date(value: str, cipher: FeistelCipher) -> str | None:
    """Parse as month-first unless the first field exceeds 12. Day-first dates stay day-first."""
    if int(value.partition("/")[0]) > 12:
        return _pseudonymize_date("dmy", value, cipher, least_day=13)
    return _pseudonymize_date("mdy", value, cipher)


_MONTH_PATTERN = rf"(?:{'|'.join(_MONTHS)}|(?:Sept|{'|'.join(_SHORT_MONTHS)})\.?)"

# Only the per-country length distinguishes an IBAN's last group from a following word like "EUR".
_IBAN_PATTERN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)

# (kind, regex, function that validates and replaces). The first match at a position wins.
_PII_FORMATS: list[tuple[str, str, Callable[[str, FeistelCipher], str | None]]] = [
    (
        "email",
        r"\w[\w.%+-]{0,63}+@(?:[\w-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    ("iban", rf"(?=[A-Z]{{2}}\d\d)(?:{_IBAN_PATTERN})", _pseudonymize_iban),
    (
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
        _pseudonymize_iban,
    ),
    (
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    ("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    ("date", r"\d{4}(?:-\d\d-|/\d\d/)\d\d", partial(_pseudonymize_date, "ymd")),
    (
        "date",
        rf"\d\d?\.\d\d?\.\d{{4}}|\d\d? {_MONTH_PATTERN} \d{{4}}",
        partial(_pseudonymize_date, "dmy"),
    ),
    ("date", rf"{_MONTH_PATTERN} \d\d?,? \d{{4}}", partial(_pseudonymize_date, "mdy")),
    ("date", r"\d\d?/\d\d?/\d{4}", _pseudonymize_slash_date),
    ("ipv4", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ipv4),
    (
        "ipv6",
        r"[23][0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?!\.\d)",
        _pseudonymize_ipv6,
    ),
    (
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}",
        _pseudonymize_phone,
    ),
    (
        "phone",
        r"\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){5,12}",
        _pseudonymize_phone,
    ),
]


def _compile_pii_pattern(start: int) -> re.Pattern:
    """Compile ``_PII_FORMATS[start:]`` into one regex.

    A match must not touch other word characters, except for a following ISO 8601 time ("T12...").
    """
    alternatives = "|".join(
        f"(?P<format{n}>{_PII_FORMATS[n][1]})" for n in range(start, len(_PII_FORMATS))
    )
    ascii_alternatives = alternatives.replace(r"Z\d]", "Z0-9]").replace(r"\d", "[0-9]")
    lookahead = "(?=[0-9A-Z(+])" if start else ""
    return re.compile(
        rf"{lookahead}(?<!\w)(?:{ascii_alternatives})(?:(?!\w)|(?=T[0-9]))"
    )


# Any word could start an email address, so the pattern with emails is several times slower.
_WITH_EMAIL = _compile_pii_pattern(0)
_WITHOUT_EMAIL = _compile_pii_pattern(1)
