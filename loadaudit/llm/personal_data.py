"""Regex patterns, name lists and alphabets for detecting and pseudonymizing personal data (PII)."""

from __future__ import annotations

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"

# Java regex for each identifier type. If two match at the same position, the first takes precedence.
IDENTIFIERS = {
    "email": (
        r"(?<![\p{L}\p{N}])[\p{L}\p{N}][\p{L}\p{M}\p{N}._%+-]{0,255}+"
        r"@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
    ),
    "ip": rf"(?<!\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "card": (
        r"(?<![\p{L}\p{N}+])(?<!\d[.,])"
        r"(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\p{L}*+\d)"
    ),
    "national_id": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?!-?\d)",
    "phone": (
        r"(?<!\d)(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,11})(?!\d)"
    ),
}

# Country code of an international phone number: the digits up to a separator, or else one or two digits.
COUNTRY_CODE = r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)"

# Honorifics that precede a family name.
TITLES = "Mr Mrs Ms Mx Miss Dr Prof Herr Frau Madame Monsieur Mme Señor Señora Sr Sra".split()

# Common given names by script and gender. A name is replaced by another from the same list.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amanda Ana Angela Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena "
        "Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa "
        "Lucía Margaret Maria María Marie Mary Monika Nathalie Olivia Patricia Priya Sarah Sofia Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andreas Andrew Anthony Antonio Carlos Charles Christopher Daniel David Edward Francisco "
        "François George Hans Henry Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis "
        "Manuel Matthew Michael Miguel Mohammed Nicolas Paul Pedro Peter Pierre Richard Robert Stefan "
        "Thomas William"
    ).split(),
    (
        "Latin",
        "either",
    ): "Alex Andrea Casey Chris Dominique Jamie Kim Robin Sam Sasha".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    ("Cyrillic", "male"): (
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей"
    ).split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Άννα Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Gender-specific suffixes of Russian, Polish, Czech, Icelandic and Greek family names.
GENDERED_ENDINGS = "ов ова ев ева ин ина ский ская ski ska cki cka ová sson dóttir ος ου ης η ας".split()

# Pairs of (regex character class, replacement characters). The first matching class is used,
# so vowels map to vowels and surrogates stay pronounceable.
ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghjklmnprstvwz"),
    ("[аеёиоуыэюяії]", "аеиоуя"),
    (r"\p{IsCyrillic}", "бвгджзклмнпрстфхчш"),
    ("[αάεέηήιίοόυύωώ]", "αεηιοω"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsHebrew}", "אבגדהוזחטיכלמנסעפצקרשת"),
    (r"\p{IsArabic}", "ابتجحدرزسشصطعفقكلمنهوي"),
    (r"\p{IsDevanagari}", "कखगचजटडतदनपबमयरलवशसह"),
    (r"\p{IsHiragana}", "あいうえおかきくけこさしすせそたちつてと"),
    (r"\p{IsKatakana}", "アイウエオカキクケコサシスセソタチツテト"),
    (r"\p{IsHangul}", "강김민박서수영윤은이임장정조준지최한현호"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗"),
    (r"\p{L}", "abcdefghijklmnopqrstuvwxyz"),
)
