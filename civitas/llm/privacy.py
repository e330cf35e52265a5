"""Replace personal data by surrogates of the same kind.

Patterns find mail addresses, telephone and card numbers, network addresses, long
hexadecimal secrets, and names behind a title.  What they find is reduced to an
identity: the digits of a number whatever its spacing, a name or address whatever its
case.  Each identity gets one surrogate, drawn from a digest of it and a secret key, so
that all mentions of a person or number stay alike and nobody can go back without
the key.  Numbers keep their format, names the title's gender and the script.

A name behind a title tells who a document speaks of.  The words of that name are then
replaced wherever they stand capitalised in it, with or without a title.

Two identities never share a surrogate, nor is a surrogate a real identity of the
corpus: those that clash draw again, from a larger range, until none do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from civitas.session import cut_lineage

MAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}"
SECRET = r"\b(?=[0-9a-fA-F]*[a-fA-F])[0-9a-fA-F]{32,}+\b"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)"
CARD = r"(?<!\d)\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,4}(?!\d)"
PHONE = r"(?<![\w+])\+?\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\w+])\+\d{8,15}(?!\d)"
HE = "Mr|Sir|Herr|Monsieur|Señor|Signor|Господин"
SHE = "Mrs|Ms|Miss|Frau|Madame|Señora|Signora|Госпожа"
KINDS = {"mail": MAIL, "secret": SECRET, "address": ADDRESS, "card": CARD, "phone": PHONE}
GIVEN = {
    ("he", "latin"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan"],
    ("she", "latin"): ["Alice", "Berta", "Clara", "Diana", "Emma", "Flora", "Hanna", "Irma"],
    ("he", "cyrillic"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Олег"],
    ("she", "cyrillic"): ["Анна", "Вера", "Галина", "Дарья", "Елена", "Жанна", "Ирина", "Ольга"],
}
SYLLABLES = {
    "latin": ["ba", "den", "fi", "gor", "hal", "ki", "lam", "mer", "no", "pel", "ros", "su", "tan", "ver", "win", "zo"],
    "cyrillic": ["ба", "ден", "фи", "гор", "хал", "ки", "лам", "мер", "но", "пел", "рос", "су", "тан", "вер", "вин", "зо"],
}
_NAME = r"\p{Lu}\p{L}+(?:['-]\p{Lu}\p{L}*)*|\p{Lu}['-]\p{Lu}\p{L}+"
#: Everything that is replaced; a name comes with its title, which tells the gender.
ANY = "|".join([*KINDS.values(), rf"\b(?:{HE}|{SHE})\.? (?:{_NAME})(?: (?:{_NAME}))?"])
#: The same, and every capitalised word, which may be part of a name known from elsewhere.
ANY_OR_WORD = rf"{ANY}|(?<!\p{{L}})(?:{_NAME})"
_TITLE = rf"^(?:{HE}|{SHE})\.? "


def _kind(found: Column) -> Column:
    kind = F.lit("name")
    for name, pattern in reversed(KINDS.items()):
        kind = F.when(found.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _identity(found: Column, kind: Column) -> Column:
    number = F.regexp_replace(found, r"\D", "")
    return F.when(kind.isin("card", "phone"), number).otherwise(F.lower(F.regexp_replace(found, _TITLE, "")))


def _pick(options: list[str], digest: Column, place: int | Column) -> Column:
    """One of the options, by two digits of a hexadecimal digest."""
    number = F.conv(F.substring(digest, place, F.lit(2)), 16, 10).cast("int")
    return F.element_at(F.array(*map(F.lit, options)), number % len(options) + 1)


def _drawn(key: str) -> Column:
    """A surrogate identity for the columns kind, gender, identity and attempt.

    Later attempts draw longer names and numbers, and addresses from 240 on, which no
    host has, so that there are enough for any number of identities."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), "kind", "identity", F.col("attempt").cast("string")), 512)
    digits = F.translate(digest, "abcdef", "360825")
    octet = lambda i: (F.conv(F.substring(digest, i, 2), 16, 10).cast("int") % 254 + 1).cast("string")
    script = F.when(F.col("identity").rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    name = F.lit(None).cast("string")
    syllables = F.sequence(F.lit(0), F.least(F.col("attempt") + 4, F.lit(60)))
    for (gender, letters), given in GIVEN.items():
        family = F.initcap(F.array_join(F.transform(syllables, lambda i: _pick(SYLLABLES[letters], digest, 3 + 2 * i)), ""))
        full = F.when(F.col("identity").contains(" "), F.concat_ws(" ", _pick(given, digest, 1), family)).otherwise(family)
        name = F.when((F.col("gender") == gender) & (script == letters), full).otherwise(name)
    length = F.length("identity")
    reserved = (F.conv(F.substring(digest, 7, 4), 16, 10).cast("int") % 760 + 240).cast("string")
    first = F.when(F.col("attempt") == 0, "10").otherwise(reserved)
    longer = F.greatest(F.col("attempt") - 7, F.lit(0))
    return (
        F.when(F.col("kind") == "mail", F.concat(F.translate(F.substring(digest, 1, 12), "0123456789", "ghijkmnopq"), F.lit("@example.org")))
        .when(F.col("kind") == "secret", F.substring(F.repeat(digest, F.ceil(length / 128).cast("int")), F.lit(1), length))
        .when(F.col("kind") == "address", F.concat_ws(".", first, octet(1), octet(3), octet(5)))
        # The first digit of a number tells its country or issuer.
        .when(F.col("kind").isin("card", "phone"), F.concat(F.substring("identity", 1, 1), F.substring(digits, F.lit(2), length - 1 + longer)))
        .otherwise(name)
    )


def surrogates(identities: DataFrame, key: str) -> DataFrame:
    """(kind, identity, surrogate) for distinct rows of kind, gender and identity.

    No two surrogates of a kind are equal, and none is an identity of the table."""
    real = identities.select("kind", F.lower("identity").alias("taken"))
    open_rows, settled = cut_lineage(identities.withColumn("attempt", F.lit(0))), None
    while True:
        drawn = open_rows.withColumn("surrogate", _drawn(key)).withColumn("taken", F.lower("surrogate"))
        first = drawn.groupBy("kind", "taken").agg(F.min("identity").alias("first"))
        used = real if settled is None else real.union(settled.select("kind", F.lower("surrogate")))
        free = first.join(used, ["kind", "taken"], "left_anti")
        drawn = cut_lineage(drawn.join(free, ["kind", "taken"], "left").withColumn("good", F.coalesce(F.col("first") == F.col("identity"), F.lit(False))))
        good = drawn.where("good").select("kind", "identity", "surrogate")
        settled = good if settled is None else settled.union(good)
        open_rows = drawn.where("not good").select("kind", "gender", "identity", (F.col("attempt") + 1).alias("attempt"))
        if open_rows.isEmpty():
            return settled


def _formatted(found: Column, surrogate: Column) -> Column:
    """The surrogate's digits in the places of the digits that were found, any others behind them."""
    parts = F.split(found, r"(?<=\d)(?=.)|(?<=\D)(?=\d)")
    nth = lambda i: F.size(F.filter(F.slice(parts, 1, i + 1), lambda p: p.rlike(r"^\d$")))
    placed = F.transform(parts, lambda p, i: F.when(p.rlike(r"^\d$"), F.substring(surrogate, nth(i), F.lit(1))).otherwise(p))
    more = F.substring(surrogate, F.length(F.regexp_replace(found, r"\D", "")) + 1, F.length(surrogate))
    return F.concat(F.array_join(placed, ""), more)


def _persons(mentions: DataFrame) -> DataFrame:
    """``mentions`` with the ``person`` meant: a surname alone means the one with a given name in the
    same text, the first in order if several share it.  ``lead`` is whom the surname alone means."""
    surname = F.when(F.col("kind") == "name", F.substring_index("identity", " ", -1))
    mentions = mentions.withColumn("surname", surname)
    whole = mentions.where("surname <> identity").groupBy("_digest", "surname").agg(F.min("identity").alias("whole"))
    mentions = mentions.join(whole, ["_digest", "surname"], "left").withColumn("lead", F.coalesce("whole", "identity"))
    return mentions.withColumn("person", F.when(F.col("surname") == F.col("identity"), F.col("lead")).otherwise(F.col("identity")))


def _replacements(named: DataFrame) -> DataFrame:
    """(_digest, found, new): what to put for each mention, and for each word of a name."""
    short = (F.col("surname") == F.col("identity")) & (F.col("person") != F.col("identity"))
    surrogate = F.when(short, F.substring_index("surrogate", " ", -1)).otherwise(F.col("surrogate"))
    number = F.col("kind").isin("card", "phone")
    new = F.when(number, _formatted(F.col("found"), surrogate)).otherwise(F.concat(F.regexp_extract("found", _TITLE, 0), surrogate))
    words = F.split(F.regexp_replace("found", _TITLE, ""), " ")
    pairs = F.zip_with(words, F.split(surrogate, " "), lambda found, new: F.struct(found.alias("found"), new.alias("new")))
    # A surname shared by several persons stands for one of them only.
    pairs = F.when(F.col("person") == F.col("lead"), pairs).otherwise(F.slice(pairs, 1, 1))
    whole = F.array(F.struct("found", new.alias("new")))
    entries = F.when(F.col("kind") == "name", F.concat(whole, pairs)).otherwise(whole)
    return named.select("_digest", F.inline(entries)).groupBy("_digest", "found").agg(F.min("new").alias("new"))


def replace_private_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with surrogates in ``text``, and their number as ``n_replaced``.

    The same ``key`` gives the same surrogates, unless they clash.  A null text stays null,
    with 0 replaced.  Names are known by a title somewhere in the text; a word that is also part of such a
    name is replaced with it.  Every row stands for itself, whatever its id; a column named
    ``n_replaced`` is replaced.  Texts without personal data are never shuffled.
    """
    docs = documents.drop("n_replaced")
    private = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    clean = docs.where(~private).withColumn("n_replaced", F.lit(0).cast("long"))
    hits = docs.where(private).withColumn("_digest", F.unhex(F.sha2("text", 256)))
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    mentions = hits.select("_digest", F.explode(F.array_distinct(found)).alias("found")).distinct()
    mentions = mentions.withColumn("kind", _kind(F.col("found"))).withColumn("identity", _identity(F.col("found"), F.col("kind")))
    mentions = cut_lineage(mentions.withColumn("gender", F.when(F.col("found").rlike(rf"^(?:{HE})\b"), "he").otherwise("she")))
    mentions = _persons(mentions)
    persons = mentions.groupBy("kind", F.col("person").alias("identity")).agg(F.min("gender").alias("gender"))
    drawn = surrogates(persons.select("kind", "gender", "identity"), key).withColumnRenamed("identity", "person")
    maps = _replacements(mentions.join(drawn, ["kind", "person"])).groupBy("_digest")
    maps = maps.agg(F.map_from_entries(F.collect_list(F.struct("found", "new"))).alias("_new"))
    joined = hits.join(maps, "_digest").withColumn("_found", F.regexp_extract_all("text", F.lit(ANY_OR_WORD), F.lit(0)))
    joined = joined.withColumn("_put", F.transform("_found", lambda x: F.element_at("_new", x)))
    pieces = F.zip_with(
        F.split("text", ANY_OR_WORD, -1),
        F.zip_with("_found", "_put", lambda found, new: F.coalesce(new, found)),
        lambda piece, new: F.concat(piece, F.coalesce(new, F.lit(""))),
    )
    n_replaced = F.size(F.filter("_put", lambda x: x.isNotNull())).cast("long")
    replaced = joined.withColumns({"text": F.array_join(pieces, ""), "n_replaced": n_replaced})
    return clean.unionByName(replaced.select(*clean.columns))
