"""Replace private data with keyed look-alikes, in SQL expressions alone.

Each kind of entity is permuted, not hashed: its characters move within their
own alphabet by shifts that depend on the key and on the other half of the
entity.  Two different entities of a kind can therefore never receive the same
replacement, and one entity receives the same one in every document.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm.tables import read

KEY_SETTING = "chainlake.surrogate.key"

#: Given names by script and gender; replacements stay in the list of the original.
GIVEN_NAMES = (
    ("Alice", "Amelia", "Andrea", "Angela", "Anna", "Anne", "Barbara", "Beatriz", "Camille", "Carmen", "Caroline",
     "Catherine", "Charlotte", "Chloé", "Christine", "Clara", "Claudia", "Cristina", "Diana", "Dorothy", "Elena",
     "Elizabeth", "Emily", "Emma", "Eva", "Florence", "Greta", "Hannah", "Heike", "Helen", "Ines", "Ingrid",
     "Isabel", "Jennifer", "Jessica", "Julia", "Karen", "Katharina", "Laura", "Linda", "Lisa", "Lucia", "Lucía",
     "Margaret", "Maria", "Marie", "Marta", "Martha", "Mary", "María", "Monika", "Nancy", "Nathalie", "Nicole",
     "Nina", "Olivia", "Patricia", "Paula", "Petra", "Pilar", "Rebecca", "Rosa", "Ruth", "Sabine", "Sandra",
     "Sarah", "Sofia", "Sophie", "Susan", "Susanne", "Teresa", "Ursula", "Valérie", "Vera", "Victoria"),
    ("Adam", "Alberto", "Alejandro", "Alexander", "Andreas", "Andrew", "Anthony", "Antonio", "Benjamin", "Bernd",
     "Brian", "Bruno", "Carlos", "Charles", "Christian", "Christopher", "Daniel", "David", "Diego", "Edward",
     "Emil", "Felix", "Fernando", "Francisco", "Frank", "François", "Frédéric", "George", "Guillaume", "Hans",
     "Henri", "Henry", "Hugo", "Ivan", "James", "Javier", "Jean", "Johannes", "John", "Jonas", "Jorge", "Joseph",
     "José", "Juan", "Jürgen", "Karl", "Kevin", "Klaus", "Laurent", "Louis", "Lucas", "Luis", "Manuel", "Mark",
     "Markus", "Martin", "Matthew", "Michael", "Michel", "Miguel", "Nicolas", "Olivier", "Oscar", "Pablo",
     "Patrick", "Paul", "Pedro", "Peter", "Philippe", "Pierre", "Rafael", "Richard", "Robert", "Stefan", "Steven",
     "Thomas", "Tobias", "William", "Wolfgang"),
    ("Александра", "Алина", "Анастасия", "Анна", "Валентина", "Вера", "Виктория", "Галина", "Дарья", "Екатерина",
     "Елена", "Ирина", "Ксения", "Людмила", "Марина", "Мария", "Надежда", "Наталья", "Нина", "Оксана", "Ольга",
     "Светлана", "Софья", "Татьяна", "Юлия"),
    ("Александр", "Алексей", "Анатолий", "Андрей", "Антон", "Борис", "Василий", "Виктор", "Владимир", "Дмитрий",
     "Евгений", "Иван", "Игорь", "Константин", "Максим", "Михаил", "Николай", "Олег", "Павел", "Петр", "Роман",
     "Сергей", "Степан", "Юрий"),
    ("Άννα", "Αγγελική", "Αικατερίνη", "Αναστασία", "Βασιλική", "Γεωργία", "Δήμητρα", "Ειρήνη", "Ελένη",
     "Ευαγγελία", "Ιωάννα", "Κωνσταντίνα", "Μαρία", "Παναγιώτα", "Σοφία", "Χριστίνα"),
    ("Αθανάσιος", "Αλέξανδρος", "Ανδρέας", "Αντώνης", "Βασίλης", "Γεώργιος", "Γιάννης", "Γιώργος", "Δημήτρης",
     "Ιωάννης", "Κωνσταντίνος", "Κώστας", "Μιχάλης", "Νίκος", "Νικόλαος", "Πέτρος", "Παναγιώτης", "Παύλος",
     "Χρήστος"),
)
#: Characters trade places within one alphabet, which keeps case, script, vowels and consonants.
NAME_ALPHABETS = ("aeiou", "AEIOU", "bcdfghjklmnpqrstvwxyz", "BCDFGHJKLMNPQRSTVWXYZ",
                  "àáâäèéêëìíîïòóôöùúûü", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ",
                  "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
                  "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ")
PLAIN_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                   "àáâäæçèéêëìíîïñòóôöœßùúûü", "ÀÁÂÄÆÇÈÉÊËÌÍÎÏÑÒÓÔÖŒÙÚÛÜ", *NAME_ALPHABETS[6:])
HEX_ALPHABETS = ("0123456789abcdef", "ABCDEF")
DIGITS = ("0123456789",)

HONORIFIC = (r"(?:Mrs?|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señora?|Sra?"
             r"|[Гг]-н|[Гг]-жа|[Гг]осподин|[Гг]оспожа|[Дд]-р|[Дд]октор|[Пп]роф|[Пп]рофессор|[Пп]ан|[Пп]ані"
             r"|[Κκ]|[Κκ]ος|[Κκ]α|[Κκ]ύριος|[Κκ]ύριο|[Κκ]υρία|[Δδ]ρ|[Κκ]αθ)\.? ")
#: One part of a name, such as Smith, O'Brien, McDonald or Jean-Pierre.
NAME = r"\p{Lu}(?:\p{Ll}++|['’](?=\p{Lu}))(?:[-'’]?\p{Lu}\p{Ll}++)*+"
NEXT_NAME = rf" (?:\p{{Lu}}\. )?{NAME}"
#: A capitalised word that may repeat part of a name.
MENTION = r"(?<!\p{L})\p{Lu}\p{L}*+(?:['’-]\p{Lu}\p{L}*+)*+"
ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\p{N}]|\.\d)"
#: Country codes by the number of digits that follow them, where that is fixed.
NATIONAL_DIGITS = {8: "45|47|65", 9: "27|31|33|34|40|41|48|51|56|61|66|351|380|420|421",
                   10: "1|7|20|30|44|52|57|58|63|90|91|92"}
#: A digit of a phone number with what may stand before it; a blank or dot before an IP address ends the number.
PHONE_DIGIT = rf"(?:[ .-](?!{ADDRESS}))?\(?\d\)?"
COMPLETE = "|".join(rf"(?:{codes})(?:[ .-]?\(0\))?(?:{PHONE_DIGIT}){{{n}}}" for n, codes in NATIONAL_DIGITS.items())
#: Patterns by kind, tried from the top where several fit.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "access_key": r"(?<![\p{L}\p{N}])(?:AKIA|ASIA)[0-9A-Z]{16}(?![\p{L}\p{N}])",
    "secret": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,128}+|[0-9A-F]{32,128}+)(?![\p{L}\p{N}])",
    "ip": rf"(?<![\p{{N}}.]){ADDRESS}",
    # Numbers of other countries end with the last group that leaves them at 15 digits or fewer.
    "phone": rf"(?<![\p{{L}}\p{{N}}+])(?:\+(?:{COMPLETE})(?!\p{{N}})|\+\d{{1,3}}(?:{PHONE_DIGIT}){{6,12}}(?!\p{{N}})"
             r"|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\p{N})|\d{3}[.-]\d{3}[.-]\d{4}(?!\p{N}))",
    "identity": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{N}-])",
    "card": r"(?<![\p{L}\p{N}])(?:\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{13,19}+)(?!\p{N})",
    "person": rf"(?<!\p{{L}})(?:{HONORIFIC}{NAME}(?:{NEXT_NAME}){{0,2}}"
              rf"|(?=\p{{Lu}})(?:{'|'.join(name for names in GIVEN_NAMES for name in names)})(?:{NEXT_NAME}){{1,2}})",
}
ANY = "|".join(p.replace(r"([ -])", r"(?<gap>[ -])").replace(r"\1", r"\k<gap>") for p in PATTERNS.values())

PASSES = 4
#: How often a name changes at most before it is none of the listed names; fewer than one in 1,000 need a second time.
WALKS = 6


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time."""
    return F.transform(F.array(value), use)[0]


def _permuted(parts: Column, key: str, kind: str, move: Callable[[Column, Column], Column]) -> Column:
    """A keyed permutation of an array of strings.

    Every pass moves one half of the elements by amounts drawn from a hash of
    the other half, so it can be undone and distinct inputs stay distinct.
    """
    def one_pass(own: Column, turn: Column) -> Column:
        still = F.array_join(F.filter(own, lambda _, i: i % 2 != turn % 2), "\u0000")
        stream = F.sha2(F.concat_ws("\u0001", F.lit(key), F.lit(kind), turn, F.size(own), F.lower(still)), 512)
        return _once(stream, lambda s: F.transform(own, lambda c, i: F.when(
            i % 2 == turn % 2,
            move(c, F.conv(F.substring(s, (i % 62) * 2 + 1, F.lit(4)), 16, 10).cast("int"))).otherwise(c)))

    return F.aggregate(F.sequence(F.lit(0), F.lit(PASSES - 1)), parts, one_pass)


def _within(alphabets: tuple[str, ...]) -> Callable[[Column, Column], Column]:
    """Move a character inside the alphabet that holds it; others stay."""
    def move(c: Column, by: Column) -> Column:
        moved = c
        for letters in reversed(alphabets):
            at = F.instr(F.lit(letters), c)
            moved = F.when(at > 0, F.substring(F.lit(letters), (at - 1 + by) % len(letters) + 1, F.lit(1))).otherwise(moved)
        return moved

    return move


def _text(value: Column, key: str, kind: str, alphabets: tuple[str, ...]) -> Column:
    """Permute the characters of the alphabets; all others keep their places."""
    return F.array_join(_permuted(F.split(value, ""), key, kind, _within(alphabets)), "")


def _address(value: Column, key: str) -> Column:
    moved = _permuted(F.split(value, r"\."), key, "ip",
                      lambda part, by: ((part.cast("int") + by) % 256).cast("string"))
    return F.array_join(moved, ".")


def _email(value: Column, key: str) -> Column:
    """The top-level domain stays."""
    top = F.regexp_extract(value, r"\.[^.]+$", 0)
    return F.concat(_text(F.substring(value, F.lit(1), F.length(value) - F.length(top)), key, "email", PLAIN_ALPHABETS), top)


def _check_sum(digits: Column) -> Column:
    """Luhn sum of a digit string whose check digit is still to follow."""
    def value(d: Column, i: Column) -> Column:
        twice = d.cast("int") * 2
        return F.when(i % 2 == 0, twice - F.when(twice > 9, 9).otherwise(0)).otherwise(d.cast("int"))

    each = F.transform(F.split(F.reverse(F.regexp_replace(digits, r"\D", "")), ""), value)
    return F.aggregate(each, F.lit(0), lambda a, b: a + b)


def _card(value: Column, key: str) -> Column:
    """The last digit keeps its distance from the right check digit, so valid numbers stay valid."""
    body = F.substring(value, F.lit(1), F.length(value) - 1)
    return _once(_text(body, key, "card", DIGITS), lambda moved: F.concat(
        moved, F.pmod(F.substring(value, -1, 1).cast("int") + _check_sum(body) - _check_sum(moved), F.lit(10)).cast("string")))


def _name(word: Column, key: str) -> Column:
    """Given names trade places within their list, other names change letter by letter.

    A name that changes into a listed one changes again until it is none, so
    no two names ever meet.
    """
    every = F.array(*(F.lit(name) for names in GIVEN_NAMES for name in names))
    out = F.aggregate(F.sequence(F.lit(1), F.lit(WALKS)), F.lit(None).cast("string"), lambda now, _: F.when(
        now.isNull() | F.array_contains(every, now), _text(F.coalesce(now, word), key, "person", NAME_ALPHABETS)).otherwise(now))
    for names in GIVEN_NAMES:
        # The key sets an order; each name is replaced by the next.
        order = sorted(names, key=lambda name: sha256(f"{key}\0{name}".encode()).digest())
        listed = F.array(*map(F.lit, order))
        at = F.array_position(listed, word)
        out = F.when(at > 0, F.element_at(listed, (at % len(order) + 1).cast("int"))).otherwise(out)
    return out


def _names(person: Column) -> Column:
    """The parts of a person's name without the title."""
    return F.split(F.regexp_replace(person, f"^{HONORIFIC}", ""), " ")


def _person(value: Column, key: str) -> Column:
    """Title kept, every part of the name replaced on its own."""
    return F.concat(F.regexp_extract(value, f"^{HONORIFIC}", 0),
                    F.array_join(F.transform(_names(value), lambda word: _name(word, key)), " "))


def _without_mentions(gaps: Column, found: Column, key: str) -> Column:
    """Replace what repeats a part of a name in ``found``, also in capitals, in the text between entities."""
    people = F.filter(found, lambda e: e.rlike(f"^(?:{PATTERNS['person']})$"))
    names = F.array_distinct(F.flatten(F.transform(people, _names)))

    def replaced(pairs: Column) -> Column:
        def one(word: Column) -> Column:
            same = F.filter(pairs, lambda p: (p["old"] == word) | (F.upper(p["old"]) == word))
            return _once(F.get(same, F.lit(0)), lambda p: F.when(p["old"] == word, p["new"]).otherwise(
                F.coalesce(F.upper(p["new"]), word)))

        return F.transform(gaps, lambda gap: F.array_join(F.flatten(F.zip_with(
            F.split(gap, MENTION, -1), F.transform(F.regexp_extract_all(gap, F.lit(MENTION), F.lit(0)), one),
            lambda between, new: F.array(between, F.coalesce(new, F.lit(""))))), ""))

    return _once(names, lambda known: F.when(F.size(known) > 0, _once(
        F.transform(known, lambda n: F.struct(n.alias("old"), _name(n, key).alias("new"))), replaced)).otherwise(gaps))


def kind_of(entity: Column) -> Column:
    found = F.lit("person")
    for kind in reversed([k for k in PATTERNS if k != "person"]):
        found = F.when(entity.rlike(f"^(?:{PATTERNS[kind]})$"), kind).otherwise(found)
    return found


def surrogate(entity: Column, key: str) -> Column:
    """The replacement of one entity."""
    ways = {
        "email": _email(entity, key),
        "access_key": F.concat(F.substring(entity, 1, 4), _text(
            F.substring(entity, F.lit(5), F.length(entity)), key, "access_key", PLAIN_ALPHABETS[:3])),
        "secret": F.when(entity == F.lower(entity), _text(entity, key, "secret", HEX_ALPHABETS))
                   .otherwise(F.upper(_text(F.lower(entity), key, "secret", HEX_ALPHABETS))),
        "ip": _address(entity, key),
        # The country code stays.
        "phone": _once(F.regexp_extract(entity, r"^\+\d{1,3}(?=[ .-])", 0), lambda code: F.concat(
            code, _text(F.substring(entity, F.length(code) + 1, F.length(entity)), key, "phone", DIGITS))),
        "identity": _text(entity, key, "identity", DIGITS),
        "card": _card(entity, key),
    }

    def choose(kind: Column) -> Column:
        chosen = _person(entity, key)
        for name, way in ways.items():
            chosen = F.when(kind == name, way).otherwise(chosen)
        return chosen

    return _once(kind_of(entity), choose)


def replace_private_data(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """Replace e-mail and IP addresses, phone, card and identity numbers, secrets and names.

    A name is known by its title or by a listed given name before a surname.
    Each of its parts is then replaced wherever the same text repeats it.
    All other columns and all other characters stay as they are.  A null text
    stays null; a text without entities is returned unchanged.
    """
    text = F.col(column)

    def rebuilt(found: Column) -> Column:
        gaps = _without_mentions(F.split(text, ANY, -1), found, key)
        joined = F.array_join(F.flatten(F.zip_with(
            gaps, F.transform(found, lambda e: surrogate(e, key)),
            lambda gap, new: F.array(gap, F.coalesce(new, F.lit(""))))), "")
        return F.when(F.size(found) > 0, joined).otherwise(text)

    return docs.withColumn(column, _once(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), rebuilt))


def document_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its private data replaced, under the key of the session setting ``KEY_SETTING``."""
    key = spark.conf.get(KEY_SETTING, "corpus")
    return replace_private_data(read(spark, root, "documents"), key).select("doc_id", "text")
