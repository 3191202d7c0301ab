"""Replace personal data with keyed pseudonyms of the same format, with SQL functions only."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OCTET = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
ADDRESS = rf"(?<![0-9.]){OCTET}(?:\.{OCTET}){{3}}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9])"
PHONE = r"(?<![0-9+(])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
# A further digit of an international number, in any grouping. With +1, +33 and +34 the length is known.
NEXT = rf"(?:[ .-](?!{DATE}|{ADDRESS}))?\(?[0-9]\)?"
# Kinds are told apart again by these patterns, in this order.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "address": ADDRESS,
    "date": DATE,
    "phone": rf"(?<![0-9+])\+(?:1(?:{NEXT}){{10}}|3[34](?:{NEXT}){{9}}|[0-9](?:{NEXT}){{7,14}})(?![0-9])|{PHONE}",
    # Digits that may hold cards among other numbers, up to where another kind begins.
    "card": rf"(?<![0-9])[0-9](?:(?:[ -](?!{DATE}|{ADDRESS}|{PHONE}))?+[0-9]){{12,}}+",
    "plain phone": r"(?<![A-Za-z0-9_]|[0-9][.,])[0-9]{10}(?![A-Za-z0-9_]|[.,][0-9])",
}
PERSONAL = "|".join(PATTERNS.values())
COUNTRY = "^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
ERA = 270 * 270  # days in a block of dates that are exchanged with each other, about 200 years
WINDOW = 64  # groups of digits that are searched for cards at once
DATE_FORMATS = {"-": "yyyy-MM-dd", "/": "dd/MM/yyyy", ".": "dd.MM.yyyy"}


def _let(name: str, value: str, body: str) -> str:
    """SQL for `body` with `value` computed once and called `name` in it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _keyed(*parts: str) -> str:
    """SQL for a number from 0 to 16**15 - 1 that depends on the key and all `parts`."""
    return f"cast(conv(substr(sha2(concat_ws('|', secret, {', '.join(parts)}), 256), 1, 15), 16, 10) as long)"


def feistel(a: str, b: str, size_a: str, size_b: str, kind: str, rounds: int = 8) -> str:
    """SQL for a keyed permutation of pairs (a, b) with a < size_a and b < size_b, as a struct.

    Each round adds a keyed function of one half to the other, so each can be undone.
    """
    return (f"aggregate(sequence(1, {rounds}), struct(cast({a} as long) AS a, cast({b} as long) AS b), (s, r) -> if(r % 2 = 1, "
            f"struct(pmod(s.a + {_keyed(f"'{kind}'", 'r', 's.b')}, {size_a}) AS a, s.b AS b), "
            f"struct(s.a AS a, pmod(s.b + {_keyed(f"'{kind}'", 'r', 's.a')}, {size_b}) AS b)))")


def _permuted_digits(digits: str, kind: str) -> str:
    """SQL for as many digits as `digits` (2 to 36), permuted among all of that length."""
    left, right = "cast(length(d) div 2 as int)", "cast(length(d) - length(d) div 2 as int)"
    pair = feistel(f"substr(d, 1, {left})", f"substr(d, {left} + 1)", f"cast(pow(10, {left}) as long)",
                   f"cast(pow(10, {right}) as long)", kind)
    return _let("d", digits, _let("p", pair, f"concat(lpad(cast(p.a as string), {left}, '0'), "
                                             f"lpad(cast(p.b as string), {right}, '0'))"))


def _check_digit(body: str) -> str:
    """SQL for the last digit that makes a card number valid, from the digits before it."""
    digit = "cast(substr(c, i, 1) as int)"
    doubled = f"if((length(c) - i) % 2 = 0, 2 * {digit} - if({digit} > 4, 9, 0), {digit})"
    total = f"aggregate(sequence(1, length(c)), 0, (t, i) -> t + {doubled})"
    return _let("c", body, f"cast((10 - {total} % 10) % 10 as string)")


def _with_digits(digits: str) -> str:
    """SQL for the match `m` with its digits replaced in order by `digits`."""
    return _let("n", digits, "array_join(transform(split(m, '[0-9]', -1), (s, i) -> concat(s, substr(n, i + 1, 1))), '')")


def numbers() -> str:
    """SQL for the match `m` cut into single values: cards and other numbers, each with the separator after it.

    A card is the longest row of whole groups with a right check digit. Rows within a longer one
    count only if they have no group of one or two digits, as lists of small numbers would often pass.
    """
    row = "array_join(slice(groups, k, n), '')"
    valid = _let("v", f"regexp_replace({row}, '[^0-9]', '')",
                 f"if(length(v) between 13 and 19, right(v, 1) = {_check_digit('substr(v, 1, length(v) - 1)')}, false)")
    longest = ("w = 0 AND k = 1 AND (n = size(groups) OR "
               "length(regexp_replace(array_join(slice(groups, 1, n + 1), ''), '[^0-9]', '')) > 19)")
    sizes = f"filter(sequence(1, least(19, size(groups) - k + 1)), n -> {valid} AND ({longest} OR NOT {row} rlike '(?<![0-9])[0-9]{{1,2}}(?![0-9])'))"
    none = "cast(array() AS array<string>)"
    cut = (f"aggregate(sequence(1, least({WINDOW}, size(groups))), struct(o.upto AS upto, {none} AS made), (s, k) -> if(k <= s.upto, s, "
           + _let("size", f"coalesce(array_max({sizes}), 1)",
                  "struct(k + size - 1 AS upto, array_append(s.made, array_join(slice(groups, k, size), '')) AS made)") + "))")
    window = _let("w", "size(o.made)", _let("groups", "regexp_extract_all(part, '[0-9]+[ -]?', 0)", _let(
        "c", cut, f"struct(greatest(c.upto - {WINDOW}, 0) AS upto, array_append(o.made, c.made) AS made)")))
    # Long lists are cut a window at a time, each with the groups that a card may reach into, so that time grows with length.
    group = "(?:[0-9]++[ -]?+)"
    parts = f"regexp_extract_all(m, '(?=({group}{{1,{WINDOW + 20}}}+)){group}{{1,{WINDOW}}}+', 1)"
    cards = f"flatten(aggregate({parts}, struct(0 AS upto, cast(array() AS array<array<string>>) AS made), (o, part) -> {window}).made)"
    return f"if(m rlike r'^(?:{PATTERNS['card']})$', {cards}, array(m))"


def pseudonym() -> str:
    """SQL for the pseudonym of the match `m`; the match itself if it isn't valid."""
    only = "regexp_replace(m, '[^0-9]', '')"
    email = f"concat('u', {_permuted_digits(f"lpad(cast({_keyed("'email'", 'lower(m)')} as string), 18, '0')", 'email')}, '@example.invalid')"
    octets = "split(m, '[.]')"
    address = _let("o", octets, _let("p", feistel("o[0] * 256 + o[1]", "o[2] * 256 + o[3]", "65536", "65536", "address"),
                                     "concat_ws('.', p.a div 256, p.a % 256, p.b div 256, p.b % 256)"))
    days = {mark: f"date_diff(to_date(try_to_timestamp(m, '{form}')), date'0001-01-01')" for mark, form in DATE_FORMATS.items()}
    moved = _let("p", feistel(f"(n % {ERA}) div 270", f"n % {ERA} % 270", "270", "270", "date"),
                 f"date_add(date'0001-01-01', cast(n div {ERA} * {ERA} + p.a * 270 + p.b as int))")
    dates = " ".join(f"WHEN instr(m, '{mark}') > 0 THEN " + _let("n", days[mark], f"if(n is null, m, date_format({moved}, '{form}'))")
                     for mark, form in DATE_FORMATS.items())
    code = f"if(m like '+%', length(regexp_extract(v, '{COUNTRY}', 0)), 0)"
    phone = _let("v", only, _with_digits(_let(
        "c", code, f"concat(substr(v, 1, c), {_permuted_digits('substr(v, c + 1)', 'phone')})")))
    body = f"concat(substr(v, 1, 1), {_permuted_digits('substr(v, 2, length(v) - 2)', 'card')})"
    card = _let("v", only, f"if(length(v) not between 13 and 19 OR right(v, 1) <> {_check_digit('substr(v, 1, length(v) - 1)')}, m, "
                + _with_digits(_let("w", body, f"concat(w, {_check_digit('w')})")) + ")")
    kinds = {k: "r'^(?:" + p + ")$'" for k, p in PATTERNS.items()}
    return (f"CASE WHEN instr(m, '@') > 0 THEN {email} WHEN m rlike {kinds['address']} THEN {address} "
            f"WHEN m rlike {kinds['date']} THEN CASE {dates} END WHEN m rlike {kinds['phone']} OR m rlike '^[0-9]{{10}}[ -]?$' THEN {phone} ELSE {card} END")


def session_key(spark: SparkSession) -> str:
    """The key set as `spark.tessera.pseudonymKey`, or a random one that lasts as long as the session.

    Set it to your own secret to get the same pseudonyms in several sessions.
    """
    key = spark.conf.get("spark.tessera.pseudonymKey", None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set("spark.tessera.pseudonymKey", key)
    return key


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with personal data in `text` replaced, and the number of values replaced in `n_replaced`.

    E-mail addresses, IPv4 addresses, dates, phone numbers and payment cards get values of the same
    format: a number is moved by a permutation of all numbers of its length that depends on `key`,
    a card keeps its first digit and a right check digit, a phone number its country code, a date stays
    a date of its era. Equal values get
    equal pseudonyms in every document. Numbers that fail their kind's check stay, as does all
    other text. NULL and empty texts stay as they are.
    """
    pieces = F.expr(_let("parts", f"split(text, r'{PERSONAL}', -1)", "if(size(parts) = 1, struct(text AS text, 0L AS n), "
                         + _let("found", f"regexp_extract_all(text, r'{PERSONAL}', 0)",
                                _let("made", f"transform(found, m -> transform({numbers()}, m -> struct(m AS old, {pseudonym()} AS new)))",
                                     "struct(array_join(transform(parts, (p, i) -> concat(p, coalesce(array_join(get(made, i).new, ''), ''))), '') AS text, "
                                     "cast(size(filter(flatten(made), x -> x.new <> x.old)) as long) AS n)")) + ")"))
    others = [c for c in docs.columns if c not in ("text", "n_replaced")]
    made = docs.select(*others, F.col("text").cast("string").alias("text"), F.lit(key).alias("secret"))
    made = made.select(*others, pieces.alias("__made"))
    return made.select(*[F.col("__made.text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "n_replaced"],
                       F.coalesce("__made.n", F.lit(0)).alias("n_replaced"))
