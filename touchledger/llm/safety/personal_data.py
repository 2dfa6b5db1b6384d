"""Column expressions for detecting, classifying and parsing mentions of PII and secrets in text."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender. Used to detect the start of a name and as surrogates for each other.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Barbara Camille Carmen Charlotte Claudia Elizabeth Emily Emma Helga Isabel Jane "
    "Jennifer Julia Laura Linda Lucía Margaret Maria Marie Mary Monika Nathalie Olivia Patricia Sabine Sarah "
    "Sophie Susan Ursula",
    (
        "Latin",
        "male",
    ): "Andrew Antonio Carlos Charles Daniel David François George Jacques James Javier John José "
    "Joseph Juan Jürgen Klaus Manuel Matthew Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas "
    "William Wolfgang",
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Ιωάννα Μαρία Σοφία",
    (
        "Greek",
        "male",
    ): "Αθανάσιος Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
}
# Honorifics also mark the start of a name, but are not replaced.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sra Господин Госпожа Κύριος Κυρία".split()

# Separators that group the digits of a number without changing its value.
SEPARATOR_CHARS = " .-()"

_NO_LETTER_BEFORE = r"(?<![\p{L}\p{N}])"
_NO_LETTER_AFTER = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_KEY_PREFIX = r"(?:AKIA|gh[pos]_|sk-|xox[bp]-)"
_SECRET_ASSIGNMENT = r"""(?<=[:= "'])(?=[\w/+-]{16})(?<=(?i:token|secret|key|password)["']? ?[:=] ?["']?)"""
_NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}\p{L}{0,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
_GIVEN_NAME_PATTERN = "|".join(
    name for names in GIVEN_NAMES.values() for name in names.split()
)
_PARTS = ("head", "body", "tail")


@dataclass(frozen=True)
class EntityType:
    """An entity type. `head` and `tail` match a mention's preserved prefix and suffix; the rest is its *body*.

    Mentions refer to the same entity if their bodies match ignoring case and, for `grouped` types, `SEPARATOR_CHARS`.
    """

    name: str
    pattern: str
    head: str = ""
    tail: str = ""
    grouped: bool = False


# Entity types identified by format alone. The first match takes precedence.
STRUCTURED_TYPES = (
    EntityType(
        "email",
        r"[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        tail=r"\.\p{L}+",
    ),
    EntityType("ipv4", rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"),
    EntityType("ipv6", r"(?:\p{XDigit}{1,4}+:){7}\p{XDigit}{1,4}" + _NO_LETTER_AFTER),
    EntityType("social_security", r"\d{3}-\d\d-\d{4}(?!-?\d)", grouped=True),
    EntityType(
        "card",
        r"(?=\d)(?<!\d\.)(?:\d{15,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
        grouped=True,
    ),
    EntityType(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)|\+\d(?:[ .()-]{0,2}\d){7,14}(?!\d)",
        head=r"\+(?:[17]|\d{2,3}(?=\D)|\d\d)",
        grouped=True,
    ),
    EntityType(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?" + _NO_LETTER_AFTER,
        grouped=True,
    ),
)
SECRET = EntityType(
    "secret",
    rf"(?:{_KEY_PREFIX}|{_SECRET_ASSIGNMENT})(?=[\w/+-]{{0,255}}?\d)[\w/+-]{{16,4096}}+",
    head=_KEY_PREFIX,
)
GIVEN_NAME = EntityType("given_name", f"(?iu:{_GIVEN_NAME_PATTERN})")
# The tail matches the gendered suffixes of Slavic and Greek family names.
FAMILY_NAME = EntityType(
    "family_name",
    r"\D+",
    tail=r"(?<=..)(?iu:[oe]v[aá]?|sk[aiy]|[оеё]ва?|ина?|ск(?:ий|ая)|ος|ου|ης|η)",
)
ENTITY_TYPES = (*STRUCTURED_TYPES, GIVEN_NAME, FAMILY_NAME, SECRET)


def extract_name_words(text: Column) -> Column:
    """Return the distinct words of the names in `text` that start with a title or a known given name."""
    title_pattern = rf"(?:{'|'.join(TITLES)})\.? "
    name_pattern = rf"(?:{title_pattern}){{1,3}}+{_NAME_WORD}(?: {_NAME_WORD})?|(?:(?:{_GIVEN_NAME_PATTERN}) ){{1,3}}{_NAME_WORD}"
    names = F.regexp_extract_all(
        text,
        F.lit(rf"(?=\p{{Lu}}){_NO_LETTER_BEFORE}(?:{name_pattern}){_NO_LETTER_AFTER}"),
        0,
    )
    return F.array_except(
        F.flatten(F.transform(names, lambda name: F.split(name, r"\.? "))),
        F.lit(TITLES),
    )


def build_mention_pattern(name_words: Column) -> Column:
    """Build a regex for all mentions in a text, given its `extract_name_words`. Name words also match on their own."""
    type_patterns = "|".join(
        entity_type.pattern for entity_type in (*STRUCTURED_TYPES, SECRET)
    )
    longer_first = F.array_join(F.sort_array(name_words, asc=False), "|")
    name_pattern = F.when(
        F.size(name_words) > 0,
        F.concat(
            F.lit(r"|(?=\p{Lu})(?iu:"), longer_first, F.lit(f"){_NO_LETTER_AFTER}")
        ),
    )
    return F.concat_ws(
        "", F.lit(f"{_NO_LETTER_BEFORE}(?:{type_patterns}"), name_pattern, F.lit(")")
    )


def classify_mention(mention: Column) -> Column:
    """Return the mention's entity type name. Secret is the fallback, as its pattern depends on the preceding text."""
    matches = (
        F.when(mention.rlike(f"^(?:{entity_type.pattern})$"), entity_type.name)
        for entity_type in ENTITY_TYPES
        if entity_type is not SECRET
    )
    return F.coalesce(*matches, F.lit(SECRET.name))


def parse_mention(mention: Column, type_name: Column) -> Column:
    """Parse a mention into a struct of `head`, `body`, `tail` and `grouping` (the separators its type ignores)."""

    def extract_parts(entity_type: EntityType) -> Column:
        pattern = f"^({entity_type.head})?(.+?)({entity_type.tail})?$"
        fields = (
            F.regexp_extract(mention, pattern, group).alias(name)
            for group, name in enumerate(_PARTS, 1)
        )
        return F.struct(
            *fields,
            F.lit(SEPARATOR_CHARS if entity_type.grouped else "").alias("grouping"),
        )

    return F.coalesce(
        *(
            F.when(type_name == entity_type.name, extract_parts(entity_type))
            for entity_type in ENTITY_TYPES
        )
    )


def normalize_entity_value(parts: Column) -> Column:
    """Return the canonical value shared by all mentions of an entity: the lowercased body without separators."""
    return F.lower(F.call_function("translate", parts.body, parts.grouping, F.lit("")))


def apply_mention_format(value: Column, parts: Column) -> Column:
    """Format `value` with a mention's prefix, separators, case and suffix. Inverse of `normalize_entity_value`."""

    def append_char(acc: Column, char: Column) -> Column:
        next_char = F.substring(value, acc.used + 1, 1)
        cased = F.when(char == F.lower(char), next_char).otherwise(F.upper(next_char))
        is_separator = F.contains(parts.grouping, char)
        text = F.concat(acc.text, F.when(is_separator, char).otherwise(cased))
        return F.struct(
            text.alias("text"), (acc.used + (~is_separator).cast("int")).alias("used")
        )

    def finish(acc: Column) -> Column:
        remaining = F.substr(value, acc.used + 1)
        cased = F.when(parts.body == F.upper(parts.body), F.upper(remaining)).otherwise(
            remaining
        )
        return F.concat(parts.head, acc.text, cased, parts.tail)

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
    return F.aggregate(F.split(parts.body, ""), initial, append_char, finish)
