"""Java regular expressions for detecting personal data (PII)."""

# Common given names, grouped by script and gender. Names that are also ordinary words are
# excluded.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma
        Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret Maria
        Marie Mary Monika Nancy Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Andrew Antonio Carlos Charles Daniel David Diego George Hans Henry
        Jacques James Javier John Jose Joseph Juan Klaus Louis Lukas Manuel Matthew Michael Miguel
        Nicolas Oliver Paul Peter Pierre Rahul Richard Robert Stefan Thomas William""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Βασιλική Γεωργία Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("greek", "male"): "Ανδρέας Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
}

# Honorifics that precede a name.
TITLES = "Dr Frau Herr Miss Mlle Mme Mr Mrs Ms Prof Sr Sra Srta".split()

# Suffixes that mark gender in Slavic and Greek surnames and in most given names.
GENDERED_SUFFIX = (
    "(?:ова|ева|ина|ская|ский|ов|ев|ин|ος|ης|ας|ου|ova|eva|ska|ski|ov|ev|a|а|α)"
)

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_CAPITALISED = r"\p{Lu}(?:\p{Ll}{1,2}\p{Lu}|'\p{Lu})?\p{Ll}{1,40}+"
_NAME = rf"{_CAPITALISED}(?:-{_CAPITALISED})?"

GIVEN_NAME = (
    "(?:" + "|".join(name for names in GIVEN_NAMES.values() for name in names) + ")"
)
EMAIL = (
    r"[\p{L}\p{N}_][\p{L}\p{N}_.%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
)
IP_ADDRESS = rf"(?<![0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.[0-9])"
CARD_NUMBER = r"(?<![0-9]\.)[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
# Digit sequences of other lengths are usually timestamps or ISBNs. They count as card numbers only
# if they start with an issuer prefix and pass the Luhn check, which must run outside the regex.
RARE_CARD_START = (
    r"(?=220[0-4]|3[05689]|[456]|8[12])(?=[0-9]{13})(?<![0-9])(?<![0-9]\.)"
)
RARE_CARD_NUMBER = RARE_CARD_START + "(?:[0-9]{17,19}|[0-9]{13,14})(?![0-9])"
SOCIAL_SECURITY_NUMBER = "[0-9]{3}-[0-9]{2}-[0-9]{4}"
PHONE_NUMBER = (
    r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    r"|\+[0-9](?:[ .-]?\(?[0-9]\)?){7,13}[ .-]?[0-9]"
)

# Access keys with a known prefix, and any long value assigned to a credential field.
SECRET_PREFIX = "(?:AKIA|gh[pousr]_|sk-)"
SECRET = (
    r"(?=[A-Za-z0-9_/+-]{16})(?:AKIA[0-9A-Z]{16}|(?:gh[pousr]_|sk-)[A-Za-z0-9]{20,255}+"
    r"""|(?<=[=:"' ])(?<=(?i:key|password|secret|token)["']? ?[=:] ?["']?)"""
    r"[A-Za-z0-9_/+-]{16,4096}+)"
)

# Any capitalised word is a name candidate. It counts as a name when it follows a title or a given
# name. The next capitalised word and the preceding given name then count as names too.
NAME_SHAPE = _NAME
_NAME_PREFIX = rf"(?<!\p{{L}})(?:(?:{'|'.join(TITLES)})\.?|{GIVEN_NAME})"
FULL_NAME = rf"(?=\p{{Lu}}){_NAME_PREFIX}(?: \p{{Lu}}\.)?(?: {_NAME}){{1,2}}(?!\p{{L}})"

_WORD_CHARACTER = r"[\p{L}\p{N}_]"
_NUMBERS = "|".join([PHONE_NUMBER, IP_ADDRESS, SOCIAL_SECURITY_NUMBER, CARD_NUMBER])

# To match every mention in a document, insert its names and rare card numbers as extra
# alternatives between these two fragments.
MENTION_PATTERN_START = (
    f"(?<!{_WORD_CHARACTER})(?:{EMAIL}|{SECRET}|(?=[0-9+(])(?:{_NUMBERS})"
)
MENTION_PATTERN_END = f")(?!{_WORD_CHARACTER})"
