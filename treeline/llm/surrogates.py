"""Replaces personal data by surrogates that keep type, script and format.

A person, address or number has the same surrogate wherever it occurs, so texts
still tell who is who, and two of them never share one. Surrogates are derived
from a secret key: without it they cannot be traced back, and with it a later
run gives the same ones. Candidates that collide with each other or with data
that really occurs are derived again until none do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treeline.llm.store import written

# Repeated groups have limits, as each repetition takes stack space: a domain has at
# most 127 labels, a name at most eight initials and links before its next part.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){1,126}"
SECRET = r"(?<=(?i:token|secret|passwd|password|api_key|apikey|access_key)['\"]{0,1}\s{0,3}[=:]\s{0,3}['\"]{0,1})[^\s'\",;]{8,}"
BARE_KEY = r"(?<=\b[Bb]earer )[\w.~+/=-]{16,}+|(?<!\w)A[KS]IA[0-9A-Z]{16}(?!\w)"
PHONE = (
    r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|(?<![\w.+-])(?:\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4}|0\d{2,4}[ /]\d{6,8})(?![\w-]|\.\d)"
)
IPV6 = (
    r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])"
)
IBAN = r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)"
NUMBER = r"(?<![\d.])\d{15,19}(?![\d.]*\d)|(?<!\d)\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?!\d)|(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])|(?<!\d)(?:\d{4} \d{6} \d{5}|\d{4}-\d{6}-\d{5})(?!\d)"
# Titles that introduce a name, by the gender they tell. Only abbreviations take a full stop.
SHORT = {"male": "Mr", "female": "Mrs|Ms|Mme|Mlle|Sra|Srta", "": "Mx|Dr|Prof|Rev|Capt|Sgt"}
LONG = {
    "male": "Mister|Sir|Herrn?|Monsieur|Señor|Signor|[Гг]-н|[Гг]осподин",
    "female": "Miss|Lady|Frau|Madame|Mademoiselle|Señora|Señorita|Signora|[Гг]-жа|[Гг]оспожа",
    "": "Doctor|Professor|Doktor|Docteur|Captain|Senator|Judge|[Дд]-р|[Дд]октор|[Пп]рофессор",
}
MALE, FEMALE = (f"{SHORT[gender]}|{LONG[gender]}" for gender in ("male", "female"))
ANY_SHORT, ANY_LONG = "|".join(SHORT.values()), "|".join(LONG.values())
TITLE = rf"(?<![\p{{L}}\p{{M}}])(?:(?:{ANY_SHORT})(?:\.\s?|\s)|(?:{ANY_LONG})\s)"
# Capitalised words that are no names: they start a sentence, are titles or link the parts of a name.
NO_NAME = (
    rf"(?!(?:{ANY_SHORT}|{ANY_LONG}|President|The|An?|And|Or|But|If|In|On|At|Of|For|To|From|By|With|He|She|It|We|You|They|His|Her|"
    r"This|That|There|Then|When|Is|Was|Has|Had|Said|De[rnls]?|Die|Das|Und|Er|Sie|Es|Ein|L[aeo]s?|Et|Il|Elle|Un|Une|El|Y|D[aiu]|V[ao]n)(?![\p{L}\p{M}]))"
)
WORD = r"\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]++"
INITIAL = r"\p{Lu}(?:\.|(?=\h))(?=[\h-]?(?:\p{Lu}\.[\h-]?){0,8}\p{Lu}[\p{L}'’])"
LINK = r"(?:(?:[Dd]e[rnls]?|[Ll][ae]|[Ll]os|[Dd][aiu]|[Vv][ao]n|zu|ten|bin|ibn|al)[\h-]|" + INITIAL + r"[\h-]?){0,8}"
NAME = rf"(?:{TITLE}){{1,5}}{LINK}{NO_NAME}{WORD}(?:[\h'’-]{LINK}{NO_NAME}{WORD}){{0,2}}"
# The parts of a name, and of a text where names are looked up.
PART = rf"(?<![\p{{L}}\p{{M}}\p{{N}}])(?:{NO_NAME}{WORD}|{INITIAL})"
ENTITY = "|".join((EMAIL, SECRET, BARE_KEY, PHONE, IP, NUMBER, IPV6, IBAN)).replace("([ -])", "(?<gap>[ -])").replace(r"\1", r"\k<gap>")
# Signs without which no pattern above can match; much cheaper to look for.
HINT = r"[0-9@]|(?i:token|secret|passw|key|bearer)"

# Letters and name parts from which surrogates are built, by script.
LATIN, CYRILLIC = "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя"
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga ge ha he ja jo ka ke la le lo ma me mo na ne no pa pe ra re ro sa se ta te to va ve".split(),
    "cyrillic": "ба бе бо ва ве да де до га ге жа за зе ка ке ко ла ле ма ме мо на не но па по ра ро са се та те то фа хо".split(),
}
ENDINGS = {
    ("latin", "male"): "bert fred mund rick ton vin".split(), ("latin", "female"): "bella dora lina mina rina tessa".split(),
    ("latin", "given"): "dry kim lin ren sley wyn".split(), ("latin", "family"): "berg ford land ler man son".split(),
    ("cyrillic", "male"): "слав мир дан тон рий лий".split(), ("cyrillic", "female"): "слава мила дана рина лия сия".split(),
    ("cyrillic", "family, male"): "нов ров лов тин ский".split(), ("cyrillic", "family, female"): "нова рова лова тина ская".split(),
}
MAX_ATTEMPTS = 60


def _byte(digest: Column, i: Column | int) -> Column:
    """A number from 0 to 255 out of a hex digest, repeating after its end."""
    at = F.pmod(F.lit(i) if isinstance(i, int) else i, F.lit(64)) * 2 + 1
    return F.conv(F.substr(digest, at, F.lit(2)), 16, 10).cast("int")


def _pick(choices: str | list[str], digest: Column, i: Column | int) -> Column:
    """One character of a text, or one word of a list."""
    at = F.pmod(_byte(digest, i), F.lit(len(choices))) + 1
    if isinstance(choices, str):
        return F.substr(F.lit(choices), at, F.lit(1))
    return F.element_at(F.split(F.lit(" ".join(choices)), " "), at)


def same_shape(value: Column, digest: Column) -> Column:
    """``value`` with digits for digits and letters for letters of its script."""
    address = value.rlike(rf"^(?:{IPV6})$")
    hexadecimal = value.rlike(r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]{16,}$") | address
    upper_hexadecimal = value.rlike(r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]{16,}$")

    def swap(c: Column, i: Column) -> Column:
        return (
            F.when(c == ":", c)
            .when(hexadecimal, _pick("0123456789abcdef", digest, i))
            .when(upper_hexadecimal, _pick("0123456789ABCDEF", digest, i))
            .when(c.rlike("[0-9]"), _pick("0123456789", digest, i))
            .when(c.rlike(r"\p{IsCyrillic}") & c.rlike(r"\p{Lu}"), _pick(CYRILLIC.upper(), digest, i))
            .when(c.rlike(r"\p{IsCyrillic}"), _pick(CYRILLIC, digest, i))
            .when(c.rlike(r"\p{Lu}"), _pick(LATIN.upper(), digest, i))
            .when(c.rlike(r"\p{L}"), _pick(LATIN, digest, i))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), swap), "")


def luhn_sum(digits: Column) -> Column:
    """The checksum of a card number modulo 10; 0 if it is valid."""

    def weigh(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weigh), F.lit(0), lambda a, d: a + d) % 10


def _number(value: Column, digest: Column) -> Column:
    """Same grouping and first digit; valid checksum where the original's was."""
    drawn = F.concat(F.substring(value, 1, 1), F.substr(same_shape(value, digest), F.lit(2)))
    body = F.substr(drawn, F.lit(1), F.char_length(drawn) - 1)
    check = F.pmod(10 - luhn_sum(F.concat(F.regexp_replace(body, "[^0-9]", ""), F.lit("0"))), F.lit(10))
    return F.when(luhn_sum(F.regexp_replace(value, "[^0-9]", "")) == 0, F.concat(body, check.cast("string"))).otherwise(drawn)


def _email(value: Column, digest: Column, attempt: Column) -> Column:
    """A like name at a domain that is reserved for examples."""
    letters = F.transform(F.sequence(F.lit(40), 44 + attempt), lambda i: _pick(LATIN, digest, i))
    top = F.regexp_extract(value, r"\.(com|net|org)$", 1)
    return F.concat(
        same_shape(F.substring_index(value, "@", 1), digest), F.lit("@"), F.array_join(letters, ""),
        F.lit(".example."), F.when(top == "", "com").otherwise(top),
    )


def _name(kind: str, script: str, digest: Column, attempt: Column) -> Column:
    parts = F.transform(F.sequence(F.lit(1), 2 + attempt), lambda i: _pick(SYLLABLES[script], digest, i))
    return F.initcap(F.concat(F.array_join(parts, ""), _pick(ENDINGS[script, kind], digest, 0)))


def _surrogate(key: str) -> Column:
    """The candidate for columns kind, value and attempt."""
    kind, value, attempt = F.col("kind"), F.col("value"), F.col("attempt")
    digest = F.sha2(F.concat_ws("\0", F.lit(key), kind, value, attempt.cast("string"), F.lit(key)).cast("binary"), 512)
    octets = F.concat_ws(".", *[(1 + F.pmod(_byte(digest, 2 * i) * 256 + _byte(digest, 2 * i + 1), F.lit(254))).cast("string") for i in range(4)])
    drawn = (
        F.when(kind == "email", _email(value, digest, attempt)).when(kind == "ip", octets)
        .when(kind == "number", _number(value, digest))
    )
    for script, name in ENDINGS:
        drawn = drawn.when(kind == f"{script} {name}", _name(name, script, digest, attempt))
    return drawn.otherwise(same_shape(value, digest))


def _parts(entity: Column) -> Column:
    """An entity as array<struct<kind, value>>; a name has its parts apart."""
    title = F.regexp_extract(entity, rf"^(?:{TITLE}){{1,5}}", 0)
    names = F.regexp_extract_all(F.substr(entity, F.char_length(title) + 1), F.lit(PART), F.lit(0))
    script = F.when(entity.rlike(r"\p{IsCyrillic}+$"), "cyrillic").otherwise("latin")
    of = lambda titles: title.rlike(rf"(?<![\p{{L}}])(?:{titles})(?![\p{{L}}])")
    gender = (
        F.when(of(MALE), "male").when(of(FEMALE), "female")
        .when(script == "latin", "given").when(entity.rlike("[ая]$"), "female").otherwise("male")
    )
    family = F.concat(script, F.lit(" family"), F.when(script == "cyrillic", F.concat(F.lit(", "), gender)).otherwise(""))
    # Both halves of a double surname are surnames.
    last = F.split(F.regexp_extract(entity, r"[^\h]+$", 0), "-")
    one = lambda kind: F.array(F.struct(F.lit(kind).alias("kind"), entity.alias("value")))
    return (
        F.when(title != "", F.transform(names, lambda n, i: F.struct(
            F.when(n.rlike(r"^\p{Lu}\.?$"), "initial").when((i == F.size(names) - 1) | F.array_contains(last, n), family)
            .otherwise(F.concat_ws(" ", script, gender)).alias("kind"), n.alias("value")
        )))
        .when(entity.rlike(rf"^(?:{EMAIL})$"), one("email"))
        .when(entity.rlike(rf"^(?:{IP})$"), one("ip"))
        .when(entity.rlike(r"^\d[\d -]+$"), one("number"))
        .when(entity.rlike(r"^[+(][\d() .-]+$"), one("phone"))
        .otherwise(one("secret"))
    )


def _initial(value: Column, key: str) -> Column:
    """Another letter for an initial; there are too few for each to have its own."""
    letter, digest = F.substring(value, 1, 1), F.sha2(F.concat_ws("\0", F.lit(key), value, F.lit(key)).cast("binary"), 512)
    others = F.replace(F.when(letter.rlike(r"\p{IsCyrillic}"), CYRILLIC.upper()).otherwise(LATIN.upper()), letter, F.lit(""))
    return F.concat(F.substr(others, F.pmod(_byte(digest, 0), F.char_length(others)) + 1, F.lit(1)), F.substr(value, F.lit(2)))


def _spellings() -> Column:
    """What to look for in a text that has an entity's part, the best match first by rank."""
    kind, value, surrogate = F.col("kind"), F.col("value"), F.col("surrogate")
    entry = lambda rank, old, new: F.struct(F.lit(rank).alias("rank"), old.alias("old"), new.alias("new"))
    dotted = lambda c: F.concat(F.substring(c, 1, 1), F.lit("."))
    is_name = kind.rlike("^(?:latin|cyrillic) ")
    return (
        F.when(kind == "initial", F.array(entry(3, value, surrogate)))
        .when(is_name & ~kind.contains("family"), F.array(
            entry(0, value, surrogate), entry(1, F.upper(value), F.upper(surrogate)), entry(2, dotted(value), dotted(surrogate))
        ))
        .when(is_name, F.array(entry(0, value, surrogate), entry(1, F.upper(value), F.upper(surrogate))))
        .otherwise(F.array(entry(0, value, surrogate)))
    )


def dictionary(values: DataFrame, key: str) -> DataFrame:
    """A distinct surrogate for each distinct (kind, value).

    Of values whose candidates collide, the first keeps it and the others try
    again, as does one whose candidate is a value that occurs.
    """
    values = written(values.distinct(), "entities")
    # Genders share one pool, so that no two people of a script get one name.
    real = values.select(F.col("value").alias("surrogate"), F.lit(True).alias("taken")).distinct()
    table = values.withColumn("attempt", F.lit(0))
    for _ in range(MAX_ATTEMPTS):
        ranked = (
            table.withColumn("surrogate", _surrogate(key)).join(real, "surrogate", "left")
            .withColumn("again", F.col("taken").isNotNull() | (
                F.row_number().over(Window.partitionBy("surrogate").orderBy(F.col("attempt").desc(), "kind", "value")) > 1
            ))
        )
        ranked = written(ranked.select("kind", "value", "attempt", "surrogate", "again"), "surrogates")
        if ranked.filter("again").isEmpty():
            return ranked.select("kind", "value", "surrogate")
        table = ranked.select("kind", "value", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))
    raise ValueError("no distinct surrogates left for some values")


def replace(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, columns as given, plus n_replaced.

    Finds e-mail addresses, phone numbers, IP addresses, card, account and social
    security numbers, credentials after their label, access keys, and names after
    a title. The parts of such a name are replaced wherever the same text has
    them, with or without a title, and each counts in n_replaced. Null and empty
    texts stay as they are, as does text without such data. Rows without a
    doc_id or sharing one are treated like any other. ``n_chars`` follows the
    new text where ``docs`` has that column.
    """
    text = F.col("text")
    nothing = F.array().cast("array<string>")
    found = F.concat(
        F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))).otherwise(nothing),
        F.when(text.rlike(rf"{TITLE}[\p{{L}}]"), F.regexp_extract_all(text, F.lit(NAME), F.lit(0))).otherwise(nothing),
    )
    entities = written(docs.select(F.explode(found).alias("entity")).distinct(), "found")
    parts = entities.select("entity", F.explode(_parts(F.col("entity"))).alias("part")).select("entity", "part.*")
    initials = parts.filter("kind = 'initial'").withColumn("surrogate", _initial(F.col("value"), key))
    others = parts.filter("kind != 'initial'")
    new = (
        others.join(dictionary(others.select("kind", "value"), key), ["kind", "value"])
        .unionByName(initials)
        .select("entity", F.col("kind").rlike("^(?:latin|cyrillic) ").alias("named"), F.explode(_spellings()).alias("s"))
        .select("entity", "named", "s.*")
    )
    # Keyed by id and text: repeated or missing ids do no harm, copies spread out.
    digest = F.sha2(F.concat_ws(":", "doc_id", "text").cast("binary"), 256)
    lookups = (
        docs.select(digest.alias("__digest"), F.explode(found).alias("entity")).distinct()
        .join(new, "entity")
        .groupBy("__digest", "old").agg(F.min(F.struct("rank", "new")).alias("best"), F.max("named").alias("named"))
        .groupBy("__digest").agg(
            F.map_from_entries(F.collect_list(F.struct("old", "best.new"))).alias("__new"), F.max("named").alias("__named")
        )
    )

    def pieces(pattern: str) -> Column:
        """The text cut at each match: what stands before it, the match and its surrogate."""
        matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        return F.zip_with(F.split(text, pattern), matches, lambda a, e: F.struct(
            a.alias("before"), e.alias("old"), F.element_at(F.col("__new"), e).alias("new")
        ))

    out = (
        docs.withColumn("__digest", digest)
        .join(lookups, "__digest", "left")
        .withColumn("__pieces", F.when(F.col("__named"), pieces(f"{ENTITY}|{PART}")).when(F.col("__new").isNotNull(), pieces(ENTITY)))
        .withColumn("__replaced", F.when(
            F.col("__pieces").isNotNull(), F.size(F.filter("__pieces", lambda p: p["new"].isNotNull()))
        ).otherwise(0).cast("bigint"))
        .withColumn("text", F.when(F.col("__pieces").isNotNull(), F.array_join(F.transform(
            "__pieces", lambda p: F.concat(p["before"], F.coalesce(p["new"], p["old"], F.lit("")))
        ), "")).otherwise(text))
    )
    if "n_chars" in docs.columns:
        has = F.col("__pieces").isNotNull()
        out = out.withColumn("n_chars", F.when(has, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns, F.col("__replaced").alias("n_replaced"))
