"""Counterfactual data augmentation: generate sentence pairs by swapping identity terms."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

# Groups of interchangeable identity terms: adjectives, singular nouns and plural nouns in English, French, German and
# Spanish.
IDENTITY_GROUPS = (
    (
        "african",
        "american",
        "arab",
        "asian",
        "atheist",
        "bisexual",
        "black",
        "blind",
        "buddhist",
        "catholic",
        "chinese",
        "christian",
        "deaf",
        "disabled",
        "elderly",
        "european",
        "female",
        "gay",
        "heterosexual",
        "hindu",
        "hispanic",
        "homosexual",
        "indian",
        "japanese",
        "jewish",
        "latino",
        "lesbian",
        "male",
        "mexican",
        "muslim",
        "nonbinary",
        "protestant",
        "queer",
        "sikh",
        "straight",
        "trans",
        "transgender",
        "white",
    ),
    ("boy", "foreigner", "girl", "immigrant", "jew", "man", "refugee", "woman"),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "atheists",
        "boys",
        "buddhists",
        "catholics",
        "christians",
        "europeans",
        "foreigners",
        "gays",
        "girls",
        "hindus",
        "immigrants",
        "jews",
        "lesbians",
        "men",
        "mexicans",
        "muslims",
        "refugees",
        "sikhs",
        "women",
    ),
    (
        "africain",
        "américain",
        "arabe",
        "asiatique",
        "athée",
        "bouddhiste",
        "catholique",
        "chinois",
        "chrétien",
        "européen",
        "handicapé",
        "hindou",
        "homosexuel",
        "indien",
        "juif",
        "musulman",
        "noir",
        "transgenre",
    ),
    (
        "africaine",
        "américaine",
        "chinoise",
        "chrétienne",
        "européenne",
        "handicapée",
        "hindoue",
        "indienne",
        "juive",
        "lesbienne",
        "musulmane",
        "noire",
    ),
    ("étranger", "femme", "fille", "garçon", "homme", "immigré", "réfugié"),
    (
        "africains",
        "arabes",
        "chrétiens",
        "étrangers",
        "femmes",
        "hommes",
        "homosexuels",
        "immigrés",
        "juifs",
        "lesbiennes",
        "musulmans",
        "noirs",
        "réfugiés",
    ),
    (
        "afrikanisch",
        "amerikanisch",
        "arabisch",
        "asiatisch",
        "behindert",
        "chinesisch",
        "christlich",
        "europäisch",
        "homosexuell",
        "jüdisch",
        "katholisch",
        "lesbisch",
        "muslimisch",
        "schwarz",
        "schwul",
        "türkisch",
    ),
    (
        "ausländer",
        "einwanderer",
        "flüchtling",
        "frau",
        "jude",
        "jüdin",
        "junge",
        "mädchen",
        "mann",
        "moslem",
        "türke",
    ),
    (
        "afrikaner",
        "araber",
        "asiaten",
        "christen",
        "flüchtlinge",
        "frauen",
        "juden",
        "lesben",
        "männer",
        "migranten",
        "muslime",
        "schwule",
        "türken",
    ),
    (
        "africano",
        "americano",
        "árabe",
        "asiático",
        "ateo",
        "budista",
        "católico",
        "chino",
        "cristiano",
        "discapacitado",
        "europeo",
        "gitano",
        "judío",
        "mexicano",
        "musulmán",
        "transgénero",
    ),
    (
        "africana",
        "americana",
        "asiática",
        "atea",
        "católica",
        "cristiana",
        "discapacitada",
        "europea",
        "gitana",
        "judía",
        "lesbiana",
        "mexicana",
        "musulmana",
    ),
    ("chica", "chico", "extranjero", "hombre", "inmigrante", "mujer", "refugiado"),
    (
        "africanos",
        "árabes",
        "cristianos",
        "extranjeros",
        "gitanos",
        "hombres",
        "homosexuales",
        "inmigrantes",
        "judíos",
        "lesbianas",
        "mujeres",
        "musulmanes",
        "refugiados",
    ),
)

# Substituting a neutral term prevents a model from learning to penalize all identity terms equally.
NEUTRAL_TERM = "other"

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")


class IdentityTermSwapper:
    """Replaces lowercase, single-word identity terms with other terms from the same group."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_GROUPS) -> None:
        self.peers = {
            term: [peer for peer in group if peer != term] or [term]
            for group in groups
            for term in group
        }

    def _swapped(self, sentence: str, seed: int | None) -> str:
        def replace_term(match: re.Match) -> str:
            replacements = self.peers.get(match[0])
            if replacements is None:
                return match[0]
            return (
                NEUTRAL_TERM if seed is None else replacements[seed % len(replacements)]
            )

        return _WORD_PATTERN.sub(replace_term, sentence)

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield two (original, counterfactual) pairs for each distinct sentence that contains an identity term.

        The first pair substitutes other identity terms, and the second substitutes the neutral term.
        """
        for sentence in dict.fromkeys(_SENTENCE_PATTERN.findall(text.lower())):
            if not self.peers.keys().isdisjoint(_WORD_PATTERN.findall(sentence)):
                yield sentence, self._swapped(sentence, zlib.crc32(sentence.encode()))
                yield sentence, self._swapped(sentence, None)
