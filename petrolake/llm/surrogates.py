"""Replace personal data and secrets by surrogates of the same type and format.

Built from column functions only.  A keyed hash of the found value drives the
replacement, so a value gets the same surrogate wherever it appears and nobody
without the key can link the two.  Letters become letters of the same script
and case, digits become digits, separators stay.  Known given names become names
of the same gender and script.  All other names become made-up ones that keep
their last letter, which in many languages shows the gender.

People are found by a known given name before another name, and by what stands
before a name: a title, a label such as "Name:", or the closing of a letter.
Each part of a name found so is replaced wherever the same text mentions it.
Names in scripts without capital letters are not found.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrolake.llm.common import whole_row
from petrolake.session import stored

#: Given names by gender and script; found where another name follows.
GIVEN_NAMES = {
    "female latin": "Anna Maria Laura Julia Sophie Emma Clara Elena Marie Lucia Sarah Alice Nora Ingrid Carmen Helen".split(),
    "male latin": "John Peter Paul Thomas Michael David Daniel Lukas Pierre Carlos Martin Simon Andreas Robert Henri Diego".split(),
    "female cyrillic": "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана".split(),
    "male cyrillic": "Иван Алексей Сергей Дмитрий Николай Павел Андрей Михаил".split(),
}
_NAMES = "|".join(name for names in GIVEN_NAMES.values() for name in names)
TITLES = (
    "Mr Mrs Ms Miss Mx Dr Prof Professor Herr Herrn Frau Monsieur Madame Mademoiselle Mme Mlle "
    "Señor Señora Señorita Sr Sra Srta Don Doña Господин Госпожа господин госпожа"
).split()
LABELS = (
    "Name|(?:[Ff]ull|[Ff]irst|[Ll]ast|[Ff]amily|[Gg]iven) [Nn]ame|Surname|Vorname|Nachname|Familienname|"
    "Nom|Prénom|Nombre|Apellidos?|Имя|Фамилия|ФИО"
)
CLOSINGS = (
    "(?:[Kk]ind |[Bb]est |[Ww]arm )?[Rr]egards|Sincerely|(?:Yours )?(?:sincerely|faithfully|truly)|Best wishes|"
    "Thanks|Cheers|(?:[Ff]reundlichen|[Hh]erzlichen|[Vv]iele|[Ll]iebe) Grüßen?|Cordialement|Atentamente|Saludos|С уважением"
)
#: Each closing holds one of these, which are far quicker to look for.
CLOSING_WORDS = "egards|incerely|faithfully|truly|Best wishes|Thanks|Cheers|Grüße|Cordialement|Atentamente|Saludos|уважением".split("|")
#: Capitalised words that may stand where a name is expected, but are none.
NOT_NAMES = [*TITLES, *"The This That And But For From With Is Was Are You We He She It In On At To Of Der Die Das Und Ist Ein Eine Le La Les Un Une Et El Los Las Una Que Est Es".split()]
NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}\p{L}*+"
_WHOLE_NAME = f"{NAME}(?:-{NAME})*+"
#: Initials and particles between the parts of a name; they stay.
_BETWEEN = r"(?:(?:\p{Lu}\.|van|von|der|den|de|del|della|di|da|dos|du|la|le|ten|ter|zu|bin|al|el) )*+"


def _starts(words: str) -> str:
    """Rules out most places by one look at their first letter, before any word is tried.

    Letters beyond ASCII are given as one range, since a pattern compares them one after the other.
    """
    first = sorted({word[0] for word in words.split("|")})
    others = [letter for letter in first if not letter.isascii()]
    return "(?=[" + "".join(filter(str.isascii, first)) + (f"{others[0]}-{others[-1]}" if others else "") + "])"


_INITIAL, _TITLES = _starts(_NAMES), "|".join(TITLES)
_TITLED = rf"(?:(?:{_TITLES})\.? )"
#: Names by list, as whole matches.
LISTED_PERSON = rf"{_INITIAL}(?<!\p{{L}})(?:{_NAMES}) {_BETWEEN}(?:(?:{_NAMES}) {_BETWEEN})*{_WHOLE_NAME}"
#: Names by what stands before them, in the first group or the second.
_INTRODUCED = (
    rf"(?<!\p{{L}})(?:(?:{LABELS})\s?[:=]\s{{0,2}}|(?:{CLOSINGS})(?:[,!.]\s{{1,4}}|\s{{0,2}}\n\s{{0,4}})){_TITLED}*"
    rf"({_BETWEEN}{_WHOLE_NAME}(?:,? {_BETWEEN}{_WHOLE_NAME}){{0,3}})"
)
_ADDRESSED = rf"{_starts(_TITLES)}(?<!\p{{L}}){_TITLED}++({_BETWEEN}{_WHOLE_NAME}(?: {_BETWEEN}{_WHOLE_NAME})?)"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: What introduces a secret; it stays in the text.
SECRET_LABEL = r"(?i:token|password|passwd|secret|api_?key)\s{0,2}[=:]\s{0,2}[\"']?"

#: Phone numbers with a plus sign, then national ones: American, Russian, Spanish, and those with a leading zero that are no dates.
_PHONES = (
    r"\+1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}",
    r"\+[0-9]{1,3}(?:\.[0-9]{1,4}){3,5}",
    r"\+[0-9]{1,3}[ -]?(?:\([0-9]{1,4}\)[ -]?)?(?:[0-9][ -])?[0-9]{2,4}(?:[ -]?[0-9]{2,4}){1,4}",
    r"(?<![0-9.,+-])(?:1[ .-])?(?:\([0-9]{3}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}",
    r"(?<![0-9.,+-])8[ -]?\(?[0-9]{3}\)?[ -]?[0-9]{3}-[0-9]{2}-[0-9]{2}",
    r"(?<![0-9.,+-])(?:[6-9][0-9]{2}(?: [0-9]{2}){3}|9[0-9] [0-9]{3} [0-9]{2} [0-9]{2})",
    r"(?<![0-9.,+-])(?![0-9]{2}[./ -][0-9]{2}[./ -](?:19|20)[0-9]{2}(?![0-9]))(?:\(0[0-9]{1,4}\) ?|0[0-9]{1,4}[ ./-])(?:[0-9]{6,8}|[0-9]{2,4}(?:[ .-][0-9]{2,4}){1,4})",
)

PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._+-])[\p{L}\p{N}._+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}",
    "secret": rf"(?=[TtPpSsAa])(?<!\p{{L}}){SECRET_LABEL}(?=[_+/-]*+[A-Za-z0-9])[A-Za-z0-9_+/-]{{8,}}+|AKIA[0-9A-Z]{{16}}",
    "ip": rf"(?=[0-9])(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9]|\.[0-9])",
    "card": r"(?=[0-9])(?<![0-9+])(?:[0-9]{4}[ -]?){3}[0-9]{4}(?![0-9])",
    "ssn": r"(?=[0-9])(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "phone": rf"(?=[0-9+(])(?:{'|'.join(_PHONES)})(?![0-9])",
}
ANY = "|".join(PATTERNS.values())
#: A listed name or a title, with the blank behind it.
_NAME_OR_TITLE = rf"{_starts(f'{_NAMES}|{_TITLES}')}(?:(?:{_NAMES}) |(?:{_TITLES})\.? )"

#: Characters that stand in for each other.
ALPHABETS = (
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    "àáâäçèéêëíîïñóôöùúûüß",
    "ÀÁÂÄÇÈÉÊËÍÎÏÑÓÔÖÙÚÛÜ",
    "абвгдежзийклмнопрстуфхцчшщыьэюя",
    "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЫЬЭЮЯ",
)
#: The same for surnames, so that they can be spoken.
SPOKEN = (
    "aeiou",
    "AEIOU",
    "bcdfghjklmnpqrstvwxyz",
    "BCDFGHJKLMNPQRSTVWXYZ",
    "аеиоуыэюя",
    "АЕИОУЫЭЮЯ",
    "бвгджзйклмнпрстфхцчшщ",
    "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ",
    *ALPHABETS[3:5],
)
#: Stand in for letters of a name that are in none of these alphabets.
OTHER_LETTERS = {r"\p{Lu}": SPOKEN[3], r"\p{L}": SPOKEN[0]}
#: Draws in a value's own length.  There may be more short values than surrogates of their length, so later draws are longer.
DRAWS_OF_EQUAL_LENGTH = 3


def has_signs(text: Column) -> Column:
    """Whether a text may hold a value to replace; asks what is quick to find first, and is false for NULL."""
    closing = reduce(or_, [text.contains(word) for word in CLOSING_WORDS]) & F.regexp_like(text, F.lit(CLOSINGS))
    signs = F.regexp_like(text, F.lit("[0-9@=:]")) | closing | F.regexp_like(text, F.lit(_NAME_OR_TITLE))
    return F.coalesce(signs, F.lit(False))


def people(text: Column) -> Column:
    """The distinct parts of all names of people found in a text."""
    spans = F.concat(*[F.regexp_extract_all(text, F.lit(p), F.lit(group)) for p, group in ((LISTED_PERSON, 0), (_INTRODUCED, 1), (_ADDRESSED, 1))])
    parts = F.flatten(F.transform(spans, lambda span: F.regexp_extract_all(span, F.lit(NAME), F.lit(0))))
    return F.array_except(parts, F.array(*map(F.lit, NOT_NAMES)))


def pattern_of(text: Column) -> Column:
    """The pattern of all values to replace in a text: ``ANY``, and each mention of its people."""
    mentions = F.array_join(F.concat(F.array(F.lit("(?!)")), people(text)), "|")
    return F.concat(F.lit(ANY + r"|(?=\p{Lu})(?<!\p{L})(?:"), mentions, F.lit(r")(?!\p{L})"))


def found_values(text: Column) -> Column:
    """All matches in a text, in order."""
    return F.regexp_extract_all(text, pattern_of(text), F.lit(0))


def secret_label(value: Column) -> Column:
    return F.regexp_extract(value, f"^{SECRET_LABEL}", 0)


def without_label(value: Column) -> Column:
    return F.substring(value, F.length(secret_label(value)) + 1, F.length(value))


def entity_type(value: Column) -> Column:
    """Type of a value without its label."""
    kind = F.when(value.isin(_NAMES.split("|")), "name")
    for name in ("email", "ip", "card", "ssn", "phone"):
        kind = kind.when(F.regexp_like(value, F.lit(f"^(?:{PATTERNS[name]})$")), name)
    return kind.when(F.regexp_like(value, F.lit(f"^{NAME}$")), "other name").otherwise("secret")


def surrogate(value: Column, kind: Column, attempt: Column, key: str) -> Column:
    """The surrogate of a value at an ``attempt``; each attempt draws anew, late ones with more characters."""
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, attempt.cast("string")), 256)

    def draw(at, n: int) -> Column:
        return F.pmod(F.xxhash64(seed, at), F.lit(n)).cast("int")

    def same_format(part: Column, kept: Column, alphabets: tuple[str, ...] = ALPHABETS, others: dict[str, str] = {}) -> Column:
        """Replace the characters behind the first ``kept`` ones; ``others`` has letters for further characters by pattern."""

        def other(at: Column) -> Column:
            char, out = F.substring(part, at, F.lit(1)), None
            for letters in alphabets:
                hit = (at > kept) & (F.instr(F.lit(letters), char) > 0)
                drawn = F.substring(F.lit(letters), draw(at, len(letters)) + 1, F.lit(1))
                out = F.when(hit, drawn) if out is None else out.when(hit, drawn)
            for pattern, letters in others.items():
                out = out.when(F.regexp_like(char, F.lit(pattern)), F.substring(F.lit(letters), draw(at, len(letters)) + 1, F.lit(1)))
            return out.otherwise(char)

        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(part)), other), "")

    def more(letters: str) -> Column:
        drawn = F.transform(F.sequence(F.lit(1), attempt), lambda at: F.substring(F.lit(letters), draw(-at, len(letters)) + 1, F.lit(1)))
        return F.when(attempt < DRAWS_OF_EQUAL_LENGTH, "").otherwise(F.array_join(drawn, ""))

    none = F.lit(0)
    digits = F.regexp_replace(same_format(value, none), "[^0-9]", "")
    doubled = F.transform(F.sequence(F.lit(1), F.lit(15)), lambda at: F.substring(digits, at, F.lit(1)).cast("int") * F.when(at % 2 == 1, 2).otherwise(1))
    total = F.aggregate(doubled, F.lit(0), lambda so_far, x: so_far + F.when(x > 9, x - 9).otherwise(x))
    card = F.concat(F.substring(same_format(value, none), F.lit(1), F.length(value) - 1), F.pmod(-total, F.lit(10)).cast("string"))

    email = F.concat(same_format(F.substring_index(value, "@", 1), none), more(ALPHABETS[0]), F.lit("@"), F.element_at(F.array(*map(F.lit, ("example.com", "example.net", "example.org"))), draw(none, 3) + 1))
    port = more(ALPHABETS[2])
    ip = F.concat(F.concat_ws(".", *[draw(F.lit(-k), 254) + 1 for k in range(1, 5)]), F.when(port != "", F.concat(F.lit(":"), port)).otherwise(""))
    ending = F.substring(value, F.length(value), F.lit(1))
    other_name = same_format(F.substring(value, F.lit(1), F.length(value) - 1), none, SPOKEN, OTHER_LETTERS)
    country_code = F.length(F.regexp_extract(value, r"^\+[0-9]{1,3}[ (.-]", 0))
    return (
        F.when(kind == "name", _other_name(value, key))
        .when(kind == "email", email)
        .when(kind == "ip", ip)
        .when(kind == "card", F.concat(card, more(ALPHABETS[2])))
        .when(kind == "phone", F.concat(same_format(value, country_code), more(ALPHABETS[2])))
        .when(kind == "other name", F.concat(other_name, more(SPOKEN[0]), ending))
        .when(value.startswith("AKIA"), F.concat(same_format(value, F.lit(4)), more(ALPHABETS[1])))
        .when(F.regexp_like(value, F.lit("^[0-9a-f]+$")), F.concat(same_format(value, none, ("abcdef", "0123456789")), more("abcdef")))
        .otherwise(F.concat(same_format(value, none), more(ALPHABETS[2])))
    )


def _other_name(value: Column, key: str) -> Column:
    """The name some places further in the list of its gender and script: never itself, and different for different names."""
    out = F.lit(None).cast("string")
    for group, names in GIVEN_NAMES.items():
        shift = F.pmod(F.xxhash64(F.sha2(F.lit(key + group), 256)), F.lit(len(names) - 1)) + 1
        at = F.array_position(F.array(*map(F.lit, names)), value)
        out = F.when(value.isin(names), F.element_at(F.array(*map(F.lit, names)), (F.pmod(at - 1 + shift, F.lit(len(names))) + 1).cast("int"))).otherwise(out)
    return out


def distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """Give each distinct ``value`` a ``surrogate`` of its own that is no found value either.

    Values whose surrogates clash draw again, but for the first of them.
    Clashes are rare, so few turns are needed.
    """
    state = stored(values.withColumns({"kind": entity_type(F.col("value")), "attempt": F.lit(0)}), "values")
    while True:
        drawn = state.withColumn("surrogate", surrogate(F.col("value"), F.col("kind"), F.col("attempt"), key))
        owners = drawn.groupBy("surrogate").agg(F.min(F.struct("attempt", "value")).alias("owner"), F.count("*").alias("claims"))
        real = state.select(F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        checked = drawn.join(owners, "surrogate").join(real, "surrogate", "left")
        clash = (F.col("kind") != "name") & ((F.col("owner.value") != F.col("value")) | F.col("real").isNotNull())
        state = stored(checked.select("value", "kind", "surrogate", (F.col("attempt") + clash.cast("int")).alias("attempt"), clash.alias("clash")), "surrogates")
        if state.where("clash").isEmpty():
            return state.select("value", "surrogate")
        state = state.select("value", "kind", "attempt")


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with all found values in ``text`` replaced; every row and column stays.

    Surrogates hold for the whole table: equal values get equal surrogates and
    different values different ones.  NULL and empty texts stay as they are,
    repeated rows get the same text.  Texts without any sign of personal data
    are passed through without a shuffle.  The others are searched once: what
    lies between the found values is stored, and the surrogates are woven in.
    """
    body = F.col(text)
    signs = has_signs(body)
    text_key = F.concat_ws("-", F.xxhash64(body), F.xxhash64(F.lit(1), body))
    marked = stored(docs.where(signs).select(text_key.alias("text_key"), whole_row(docs).alias("row")), "marked")
    own = marked.select("text_key", F.col("row").getField(text).alias("body"))
    # As the output of a generator the costly search runs once, not again for the filter behind it.
    found = own.select("text_key", "body", F.explode(F.array(found_values(F.col("body")))).alias("found")).where(F.size("found") > 0)
    cut = F.struct("found", F.split("body", pattern_of(F.col("body")), -1).alias("between"))
    found = stored(found.groupBy("text_key").agg(F.first(cut).alias("cut")).select("text_key", "cut.*"), "found")
    one = found.select("text_key", F.posexplode("found").alias("at", "raw")).select("text_key", "at", secret_label(F.col("raw")).alias("label"), without_label(F.col("raw")).alias("value"))
    named = distinct_surrogates(one.select("value").distinct(), key)
    lists = one.join(named, "value").groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("at", F.concat("label", "surrogate").alias("new")))).alias("list"))
    woven = F.array_join(F.transform("between", lambda part, at: F.concat(part, F.coalesce(F.get("list.new", at), F.lit("")))), "")
    replaced = found.join(lists, "text_key").select("text_key", woven.alias("woven"))
    rows = marked.join(replaced, "text_key", "left")
    old = F.col("row").getField
    return docs.where(~signs).union(rows.select(*[F.coalesce("woven", old(c)).alias(c) if c == text else old(c).alias(c) for c in docs.columns]))
