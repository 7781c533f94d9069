"""Line-first cleaning: rules judge lines, lost text judges the document.

Each line is held against rules for punctuation, navigation and boilerplate.
Failing lines are removed. A document is rejected if the removed lines hold
more than ``MOST_LOST`` of its text, if it is too short, or if it mostly
repeats itself. Everything is built from Spark's own functions and works
within a row, so documents are never shuffled and a long text costs time in
proportion to its length (a sort of its word triples aside).

Words are runs of characters other than space and ``\\t`` to ``\\r``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"

LEAST_WORDS = 50
MOST_REPEATED = 0.5
MOST_LOST = 0.5

# Phrases of page furniture as patterns, lower case, each beginning with a letter. They count as whole words, and
# only where they make up most of a line.
PHRASES = (
    # English
    "all rights reserved", "privacy policy", "terms of use", "terms of services?", "terms and conditions", "sign up", "sign in(?:to)?", "sign out",
    "log ?in(?:to)?(?: your account)?", "log ?out", "subscribe(?:s|d|rs?)?", "unsubscribe", "newsletters?", "click here", "read more", "share this", "skip to (?:main )?content",
    "enable javascript", "requires javascript", "lorem ipsum", "back to top", "add to cart", "we use cookies", "this (?:web)?site uses cookies", "accept (?:all )?cookies", "cookie settings",
    # German
    "alle rechte vorbehalten", "datenschutz(?:erklärung)?", "impressum", "nutzungsbedingungen", "anmelden", "abmelden", "registrieren", "abonnieren", "hier klicken",
    "weiterlesen", "mehr lesen", "zum inhalt springen", "nach oben", "in den warenkorb", "wir verwenden cookies", "diese (?:web)?seite verwendet cookies", "cookies akzeptieren",
    # French
    "tous droits réservés", "politique de confidentialité", "mentions légales", "conditions d['’]utilisation", "se connecter", "se déconnecter", "s['’]inscrire", "s['’]abonner",
    "abonnez-vous", "cliquez ici", "lire la suite", "en savoir plus", "aller au contenu", "haut de page", "ajouter au panier", "nous utilisons des cookies", "ce site utilise des cookies",
    # Spanish
    "todos los derechos reservados", "política de (?:privacidad|cookies)", "aviso legal", "términos (?:de uso|y condiciones)", "iniciar sesión", "cerrar sesión", "regístrate",
    "suscríbete", "haz clic aquí", "leer más", "saltar al contenido", "volver arriba", "añadir al carrito", "usamos cookies", "utilizamos cookies", "este sitio utiliza cookies",
)


def _by_first_letter(patterns: tuple[str, ...]) -> str:
    """One pattern for all, so that a text is held only against those that begin with its letter."""
    rest: dict[str, list[str]] = {}
    for p in patterns:
        rest.setdefault(p[0], []).append(p[1:])
    return "|".join(f"{letter}(?:{'|'.join(own)})" for letter, own in rest.items())


PHRASE = rf"(?<![\p{{L}}\p{{N}}])(?:{_by_first_letter(PHRASES)})(?![\p{{L}}\p{{N}}])"
PHRASE_LINE_CHARS = 200
# Entries of menus that stand one to a line, lower case; a line must hold nothing else.
ENTRIES = (
    "home(?: ?page)?", "menu", "search", "contact(?: us)?", "about(?: us)?", "help", "faq", "site ?map", "next(?: page)?", "previous(?: page)?", "print", "share",
    "startseite", "menü", "suche", "kontakt", "über uns", "hilfe", "weiter", "zurück", "drucken", "teilen",
    "accueil", "rechercher?", "contactez-nous", "à propos", "aide", "plan du site", "suivant", "précédent", "retour", "imprimer", "partager",
    "inicio", "menú", "buscar", "contacto", "sobre nosotros", "ayuda", "mapa del sitio", "siguiente", "anterior", "volver", "imprimir", "compartir",
)
ENTRY_LINE = rf"^[^\p{{L}}\p{{N}}]*(?:{_by_first_letter(ENTRIES)})[^\p{{L}}\p{{N}}]*$"
ENTRY_LINE_CHARS = 40
# Separators between the entries of a menu, standing alone between spaces.
MENU_SEPARATOR = r"[\x20\x09][|»›·•>][\x20\x09]"
# A word of shouting or decoration: doubled marks or several symbols at its end.
LOUD_WORD = r"(?:[!?]{2}|[#*$%&<>=_~^-]{2})(?=[\x20\x09-\x0D]|$)"
MOST_MARKED = 0.2

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_text")


def _count(text: Column, pattern: str) -> Column:
    """Number of matches, as pieces between them."""
    return F.size(F.split(text, pattern, -1)) - 1


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACES, -1), lambda w: w != "")


def line_fails(line: Column) -> Column:
    """Whether a line breaks a rule; lines without a word never do."""
    n_words = _count(F.trim(line), SPACES) + 1
    # Most lines hold no mark at all; only the others are split to count.
    marked = lambda pattern: line.rlike(pattern) & (_count(line, pattern) > MOST_MARKED * n_words)
    letters = lambda part: F.char_length(F.regexp_replace(part, r"\P{L}+", ""))
    low = F.lower(line)
    boilerplate = (F.char_length(line) <= PHRASE_LINE_CHARS) & low.rlike(PHRASE) & (2 * letters(F.regexp_replace(low, PHRASE, "")) < letters(low))
    entry = (F.char_length(line) <= ENTRY_LINE_CHARS) & low.rlike(ENTRY_LINE)
    return marked(MENU_SEPARATOR) | marked(LOUD_WORD) | boilerplate | entry


def _repeated_words(triples: Column) -> Column:
    """Words covered by triples found twice or more; ``triples`` are sorted (hash, position) structs."""
    same = lambda x, i: F.coalesce(x["h"] == F.get(triples, i)["h"], F.lit(False))
    return F.array_sort(F.transform(F.filter(triples, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["p"]))


def judge(docs: DataFrame, text: str = "text", into: str = "rules") -> DataFrame:
    """Add a struct column ``into`` with ``MEASURES`` for the ``text`` column.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier one,
    ``n_repeat_words`` words in three-word windows found more than once.
    ``clean_text`` is the text without its failing lines. NULL and empty texts
    have no words and are rejected. Other columns stay as they are; an
    existing column named ``into`` is replaced.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != into])
    step = docs.select(own.alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    step = step.select("row", "text", _words(F.col("text")).alias("words"), F.split("text", "\n", -1).alias("lines"))
    words, lines = F.col("words"), F.col("lines")
    triple = lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("p"))
    step = step.select(
        "row", "text", "words", "lines",
        F.array_sort(F.slice(F.transform(words, triple), 1, F.greatest(F.size(words) - 2, F.lit(0)))).alias("triples"),
        F.filter(lines, lambda line: line.rlike(WORD)).alias("full_lines"),
        F.filter(lines, lambda line: ~line_fails(line)).alias("good_lines"),
    )
    step = step.select("row", "text", "words", "full_lines", "good_lines", _repeated_words(F.col("triples")).alias("starts"))
    starts = F.col("starts")
    covered = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))))
    total = lambda numbers: F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)
    step = step.select(
        "row",
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        total(covered).alias("n_repeat_words"),
        F.char_length("text").alias("n_chars"),
        F.array_join("good_lines", "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    enough = F.char_length("clean_text") >= (1 - MOST_LOST) * F.col("n_chars")
    # Always true, but not known to be: otherwise a filter on the verdict is moved to the scan, where Spark
    # puts all steps above into one expression and repeats them for every word.
    here = F.monotonically_increasing_id() >= 0
    step = step.withColumns({"base_failed": F.when(here, failed), "kept": F.when(here, ~failed & enough)})
    return step.select("row.*", F.struct(*MEASURES).alias(into))
