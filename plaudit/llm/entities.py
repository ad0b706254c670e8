"""Detect PII in text with regular expressions and normalize mentions of the same entity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names that are not also ordinary words, keyed by gender and script.
GIVEN_NAMES = {
    (
        "female",
        "latin",
    ): """
        Alice Amélie Anna Barbara Camille Carmen Chiara Claudia Elena Elizabeth Emily Emma Francesca Giulia Hannah
        Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lucía Margaret Maria Marie Mary Monika Olivia
        Patricia Priya Sarah Sofia Sophie Susan Ursula Valentina""".split(),
    (
        "male",
        "latin",
    ): """
        Ahmed Alejandro Andrew Antonio Bob Carlos Charles Daniel David Francesco François George Giovanni Giuseppe
        Jacques James Javier John José Joseph Juan Jürgen Klaus Luca Marco Matthew Michael Miguel Paul Peter Pierre
        Rahul Richard Robert Stefan Thomas Tom William Wolfgang""".split(),
    (
        "female",
        "cyrillic",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "male",
        "cyrillic",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей".split(),
    (
        "female",
        "greek",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("male", "greek"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Honorifics. A capitalised word that follows one is treated as a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora Signor Signora".split()

GIVEN_NAME, SURNAME = "given_name", "surname"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_LABEL = (
    r"""(?i:token|secret|password|passwd|api[_-]?key)["']? {0,3}[=:] {0,3}["']?"""
)
_KEY_PREFIX = "(?:AKIA|ghp_|sk-|xox[bp]-)"
_FAMILY_NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}[\p{L}\p{M}]*+(?:-\p{Lu}\p{Ll}++)?"

# Gendered surname suffixes. They are preserved so that relatives still share a stem after replacement.
_GENDER_ENDINGS = "ова|ева|ина|ская|ов|ев|ин|ский|ος|ης|ας|ου|ska|ski|ova|ov"


@dataclass(frozen=True)
class EntityType:
    """A PII type. ``lead`` and ``tail`` match a prefix and suffix to preserve; the core between them is replaced."""

    pattern: str
    lead: str = ""
    tail: str = ""
    numeric: bool = False


ENTITY_TYPES = {
    "email": EntityType(
        r"[\p{L}\p{N}][\p{L}\p{M}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]++\.){1,8}\p{L}{2,}+",
        tail=r"\.\p{L}+",
    ),
    "secret": EntityType(
        rf"{_SECRET_LABEL}(?=[A-Za-z_/+-]*+\d)[\w/+-]{{8,}}+|{_KEY_PREFIX}[\w-]{{16,}}+",
        lead=f"{_SECRET_LABEL}|{_KEY_PREFIX}",
    ),
    "iban": EntityType(
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d{1,3})?", "[A-Z]{2}"
    ),
    "card": EntityType(
        r"\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5}", numeric=True
    ),
    "ip": EntityType(rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)", numeric=True),
    "ssn": EntityType(r"\d{3}-\d\d-\d{4}", numeric=True),
    "phone": EntityType(
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[.-])\d{3,4}[ .-]\d{4}|\+\d(?:[ .-]?\d){8,13}",
        r"\+1|\+\d{1,3}(?=\D)",
        numeric=True,
    ),
}

# Entity types whose separators are only formatting and are stripped during normalization.
GROUPED_ENTITY_TYPES = ("iban", "card", "ssn", "phone")


class EntityDetector:
    """Regex-based detector for all entity types and for person names, using the supplied given names."""

    def __init__(self, given_names: Mapping[tuple[str, str], Sequence[str]]) -> None:
        self._given = [name for names in given_names.values() for name in names]
        given_name_pattern = (
            "(?:" + "|".join([*(rf"\Q{name}\E" for name in self._given), "(?!)"]) + ")"
        )
        titled_name_pattern = rf"(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}(?:{given_name_pattern} ){{0,2}}{_FAMILY_NAME}"
        person_pattern = rf"(?=\p{{Lu}}\p{{Ll}})(?:{titled_name_pattern}|{given_name_pattern}(?: {given_name_pattern})?(?: {_FAMILY_NAME})?)"
        numeric_pattern = "|".join(
            entity_type.pattern
            for entity_type in ENTITY_TYPES.values()
            if entity_type.numeric
        )
        non_numeric_pattern = "|".join(
            entity_type.pattern
            for entity_type in ENTITY_TYPES.values()
            if not entity_type.numeric
        )
        self._alternatives = (
            rf"{non_numeric_pattern}|(?=[\d+(])(?:{numeric_pattern})|{person_pattern}"
        )

    def pattern(self, surnames: Column | None = None) -> Column:
        """Build a regex that matches any mention, including standalone occurrences of names in the ``surnames`` array."""
        alternatives = F.concat_ws("|", F.lit(self._alternatives), F.lit(surnames))
        return F.concat(
            F.lit(r"(?<![\p{L}\p{N}])(?:"), alternatives, F.lit(r")(?![\p{L}\p{N}])")
        )

    def parts(self, mention: Column) -> Column:
        """Split a mention into (``kind``, ``surface``) parts: one per word for a name, otherwise a single part."""

        def build_part(kind: Column, surface: Column) -> Column:
            return F.struct(kind.alias("kind"), surface.alias("surface"))

        def build_name_part(word: Column) -> Column:
            is_title = F.btrim(word, F.lit(".")).isin(TITLES)
            return build_part(
                F.when(word.isin(self._given), GIVEN_NAME).when(~is_title, SURNAME),
                word,
            )

        full_matches = (
            F.when(
                mention.rlike(f"^(?:{entity_type.pattern})$"),
                F.array(build_part(F.lit(name), mention)),
            )
            for name, entity_type in ENTITY_TYPES.items()
        )
        return F.coalesce(
            *full_matches, F.transform(F.split(mention, " "), build_name_part)
        )


def split_mention_part(kind: Column, surface: Column) -> dict[str, Column]:
    """Split a part into ``lead``, ``core`` and ``tail``. A title has a null kind and goes entirely into ``lead``."""
    patterns = {
        name: f"^({entity_type.lead}|)(.+?)({entity_type.tail})$"
        for name, entity_type in ENTITY_TYPES.items()
    }
    patterns |= {
        GIVEN_NAME: "^()(.+)()$",
        SURNAME: f"^()(.{{2,}}?)({_GENDER_ENDINGS}|)$",
    }

    def extract_group(group_index: int, default: Column) -> Column:
        by_kind = (
            F.when(kind == name, F.regexp_extract(surface, pattern, group_index))
            for name, pattern in patterns.items()
        )
        return F.coalesce(*by_kind, default)

    return {
        "lead": extract_group(1, surface),
        "core": extract_group(2, F.lit("")),
        "tail": extract_group(3, F.lit("")),
    }


def normalize_entity(kind: Column, core: Column) -> Column:
    """Return an entity's canonical form, so that differently formatted mentions compare equal."""
    return (
        F.when(
            kind.isin(*GROUPED_ENTITY_TYPES), F.regexp_replace(core, "[^A-Z0-9]", "")
        )
        .when(kind == "secret", core)
        .when(kind == "ip", F.regexp_replace(core, r"\b0+(?=\d)", ""))
        .otherwise(F.lower(core))
    )
