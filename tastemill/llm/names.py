"""Detection and synthetic generation of personal names in the Latin, Cyrillic and Greek scripts."""

import unicodedata
from dataclasses import dataclass
from random import Random

FEMALE, MALE = "female_name", "male_name"

# Labels for a given name of unknown gender and for a family name.
GIVEN, SURNAME = "given_name", "surname"


@dataclass(frozen=True)
class NameStyle:
    """A script's common given names, and the letters and suffixes used to generate synthetic names."""

    given: dict[str, list[str]]
    given_endings: dict[str, list[str]]
    surname_endings: list[str]
    consonants: str
    vowels: str


# Common given names that are not also ordinary words, and the gender-marking suffixes of each script.
STYLES = {
    "LATIN": NameStyle(
        given={
            FEMALE: """alice amelia anna barbara carmen catherine charlotte claire elena elizabeth emily emma fatima
                hannah helen isabel jane jennifer jessica julia laura linda lisa lucía margaret maria marie mary
                maría monika olivia patricia priya sarah sophie susan""".split(),
            MALE: """ahmed andrew antonio carlos charles daniel david edward françois george hans henry jacques
                james javier john joseph josé juan jürgen klaus luis matthew michael miguel mohammed nicolas
                oliver paul peter pierre richard robert stefan thomas william""".split(),
        },
        given_endings={
            FEMALE: ["a", "ella", "ina"],
            MALE: ["o", "bert", "us"],
            GIVEN: ["en", "ey", "is"],
        },
        surname_endings=["dóttir", "ov", "ova", "ová", "ska", "ski", "son"],
        consonants="bdfgklmnprstv",
        vowels="aeiou",
    ),
    "CYRILLIC": NameStyle(
        given={
            FEMALE: "анастасия анна дарья екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
            MALE: "александр алексей андрей владимир дмитрий иван максим михаил николай павел пётр сергей".split(),
        },
        given_endings={
            FEMALE: ["ана", "ина", "ия"],
            MALE: ["ей", "мир", "слав"],
            GIVEN: ["ша"],
        },
        surname_endings=[
            "ев",
            "ева",
            "ин",
            "ина",
            "ич",
            "ко",
            "на",
            "ов",
            "ова",
            "ская",
            "ский",
        ],
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
    ),
    "GREEK": NameStyle(
        given={
            FEMALE: "αικατερίνη βασιλική γεωργία δήμητρα ελένη ιωάννα μαρία σοφία".split(),
            MALE: "αλέξανδρος βασίλης γιάννης γιώργος δημήτρης κώστας νίκος χρήστος".split(),
        },
        given_endings={FEMALE: ["ία", "ίνη"], MALE: ["ίας", "ίνος"], GIVEN: ["ι"]},
        surname_endings=["ας", "άς", "η", "ή", "ης", "ής", "ος", "ός", "ου", "ού"],
        consonants="βγδζκλμνπρστ",
        vowels="αειο",
    ),
}

# Maps each honorific to the kind of given name it implies.
TITLES = {
    **dict.fromkeys(
        "Frau Madame Mlle Mme Mrs Ms Señora Sra Srta Госпожа Κυρία".split(), FEMALE
    ),
    **dict.fromkeys("Herr Herrn Monsieur Mr Señor Sr Господин Κύριος".split(), MALE),
    **dict.fromkeys("Dr Mx Prof".split(), GIVEN),
}

GENDERS = {
    name: kind
    for style in STYLES.values()
    for kind, names in style.given.items()
    for name in names
}

# Number of attempts that sample a common given name before falling back to a synthetic one.
_COMMON_NAME_ATTEMPTS = 3


def get_script(letter: str) -> str:
    return unicodedata.name(letter, "?").split()[0]


def split_surname(name: str) -> tuple[str, str]:
    """Split a surname into its family stem and an optional suffix that may indicate gender or origin."""
    suffixes = [
        ending
        for ending in STYLES[get_script(name[0])].surname_endings
        if name[1:].endswith(ending)
    ]
    suffix = max(suffixes, key=len, default="")
    return name.removesuffix(suffix), suffix


def generate_name(kind: str, name: str, rng: Random, attempt: int) -> str:
    """Generate a lower-case name of the same kind and script. Later attempts are longer, so names never run out."""
    style = STYLES[get_script(name[0])]
    if kind in style.given and attempt < _COMMON_NAME_ATTEMPTS:
        return rng.choice(style.given[kind])
    n_syllables = 1 + (kind == SURNAME) + attempt.bit_length() // 2
    stem = "".join(
        map(
            rng.choice,
            [style.consonants, style.vowels] * n_syllables + [style.consonants],
        )
    )
    if kind == SURNAME:
        return stem + (
            split_surname(name)[1]
            or rng.choice(style.vowels) + rng.choice(style.consonants)
        )
    return stem + rng.choice(style.given_endings[kind])
