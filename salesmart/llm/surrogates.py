"""Replace personal data by surrogates of the same kind and format.

E-mail addresses, telephone, card, bank account and IP numbers, secret tokens
and names are found by pattern.  A keyed hash of each distinct value makes its surrogate, so
a value gets the same one wherever it occurs.  Surrogates that two values
share, or that equal a value of the corpus, are drawn again until all differ.

Not found are: names without a title or a listed given name before them, postal
addresses, dates of birth, national identity numbers, local telephone numbers
without area code, and secrets that are neither long hexadecimal numbers nor
named by what stands before them, or that have no digit.

Everything is DataFrame operations.  Only texts with findings are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.common import read_table, stage

#: Common given names that reveal a name and its gender, by script.
FEMALE = ("Anna Maria Emma Julia Laura Sarah Lisa Sophie Marie Claire Camille Elena Carmen Lucia Isabel Mary Linda Susan Karen Emily "
          "Анна Мария Елена Ольга Наталья").split()
MALE = ("John Peter Paul Thomas Michael David James Robert William Daniel Hans Stefan Klaus Pierre Jean Luc Carlos Jose Juan Miguel "
        "Иван Сергей Дмитрий Алексей Николай").split()
TITLES = "Mr|Mrs|Ms|Dr|Herr|Frau|Monsieur|Madame|Señor|Señora|Господин|Госпожа"
FAMILY = r"\p{Lu}[\p{L}'’-]{1,30}"

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
PHONE = r"(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
#: Area code in brackets, or three groups as in North America, or a leading 0.
NATIONAL = (r"(?<![\p{L}\p{N}+.-])(?:\(\d{2,5}\)[ .-]?\d{3,4}(?:[ .-]?\d{2,4}){1,2}|\d{3}[ .-]\d{3}[ .-]\d{4}|0\d(?:[ .-]\d\d){4}"
            r"|0\d[ -]\d{4}[ -]\d{4}|0\d{2,4}[ /-]\d{3,4}(?:[ -]?\d{2,4}){1,2})(?![\p{L}\p{N}])")
IBAN = r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?![\p{L}\p{N}])"
ADDRESS6 = (r"(?<![\p{L}\p{N}:.])(?=[\p{XDigit}:]*\d)(?:(?:\p{XDigit}{1,4}:){7}\p{XDigit}{1,4}"
            r"|(?:\p{XDigit}{1,4}(?::\p{XDigit}{1,4}){0,6})?::(?:\p{XDigit}{1,4}(?::\p{XDigit}{1,4}){0,6})?)(?![\p{L}\p{N}:])")
#: What a word such as token or api_key before it names as a secret.
NAMED = (r"(?<=[=:][ \"']{0,2})(?<=(?i:token|key|secret|password|passwd|pwd)[\"']?\s?[=:][ \"']{0,2})"
         r"(?=[\w./+~-]*\d)[\w./+~-]{7,255}[\w/+~-]=*")
SECRET = r"(?<![\p{L}\p{N}])(?=\p{XDigit}*\d)\p{XDigit}{24,}+(?![\p{L}\p{N}])"


#: Attempts at a surrogate of the same length.
SAME_LENGTH = 3


def patterns(given: Sequence[str]) -> tuple[str, str]:
    """What fits all personal data, and a pattern quick to search for that is in every such text."""
    names = "|".join(map(re.escape, given))
    name = rf"(?=\p{{Lu}})\b(?:(?:{names})(?= {FAMILY})|(?<=\b(?:{names}) ){FAMILY}|(?<=\b(?:{TITLES})\.? ){FAMILY})"
    return "|".join((EMAIL, NAMED, PHONE, IBAN, ADDRESS6, ADDRESS, CARD, NATIONAL, SECRET, name)), \
        rf"[@\d]|(?=\p{{Lu}})(?:{names}|{TITLES})\.? \p{{Lu}}"


KINDS = (("email", "@"), ("phone", r"^\+"), ("address", r"^\d+\.\d+\.\d+\.\d+$"), ("card", r"^\d(?:[ -]?\d){12,18}$"),
         ("secret", r"^(?=.*\d)\p{XDigit}{24,}$"), ("iban", f"^{IBAN}$"), ("address6", f"^{ADDRESS6}$"), ("other number", r"\d"))


def kind_of(value: Column, female: Sequence[str], male: Sequence[str]) -> Column:
    kind = F.when(value.isin(*female), "female").when(value.isin(*male), "male").otherwise("family")
    for name, pattern in reversed(KINDS):
        kind = F.when(value.rlike(pattern), name).otherwise(kind)
    return kind


def same_format(value: Column, noise: Column) -> Column:
    """Exchange digits for digits and letters for letters, by ``noise`` of 64 hexadecimal digits."""
    digits, letters = F.translate(noise, "abcdef", "274961"), F.translate(noise, "0123456789", "ghkmnprstw")

    def exchange(c: Column, i: Column) -> Column:
        at = F.pmod(i * 7 + F.floor(i / 64), F.lit(64)).cast("int") + 1
        letter = F.substring(letters, at, F.lit(1))
        return F.when(c.rlike(r"^\d$"), F.substring(digits, at, F.lit(1))) \
            .when(c.rlike(r"^\p{Lu}$"), F.upper(letter)).when(c.rlike(r"^\p{L}$"), letter).otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), exchange), "")


def with_check_digit(number: Column) -> Column:
    """Replace the last digit so that the number passes the Luhn test of payment cards."""
    digits = F.transform(F.split(F.reverse(F.regexp_replace(number, r"\D", "")), ""), lambda c: F.coalesce(F.try_to_number(c, F.lit("9")).cast("int"), F.lit(0)))
    doubled = F.transform(digits, lambda d, i: F.when(i == 0, 0).when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    total = F.aggregate(doubled, F.lit(0), lambda a, b: a + b)
    return F.concat(F.substring(number, F.lit(1), F.char_length(number) - 1), F.pmod(10 - total % 10, F.lit(10)).cast("string"))


def with_account_check(account: Column) -> Column:
    """Set the third and fourth character so that the bank account number passes its check."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.char_length(plain)), F.substring(plain, F.lit(1), F.lit(2)), F.lit("00"))
    values = F.transform(F.split(turned, ""), lambda c: F.coalesce(F.conv(c, 36, 10).cast("int"), F.lit(0)))
    left = F.aggregate(values, F.lit(0), lambda a, v: (a * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return F.concat(F.substring(account, F.lit(1), F.lit(2)), F.lpad((98 - left).cast("string"), 2, "0"), F.substring(account, F.lit(5), F.char_length(account)))


def new_name(noise: Column, attempt: Column, ending: str, cyrillic: Column) -> Column:
    """A pronounceable name; later attempts are longer, so there is always a free one."""
    def spell(consonants: str, vowels: str, end: str) -> Column:
        c, v = F.translate(noise, "0123456789abcdef", consonants), F.translate(noise, "0123456789abcdef", vowels)
        pairs = F.transform(F.sequence(F.lit(1), 3 + F.least(attempt, F.lit(20))),
                            lambda k: F.concat(F.substring(c, k * 2, F.lit(1)), F.substring(v, k * 2 + 1, F.lit(1))))
        return F.initcap(F.concat(F.array_join(pairs, ""), F.lit(end)))

    latin_end, cyrillic_end = ending.split("/")
    return F.when(cyrillic, spell("бвгдклмнпрстзфхж", "аеиоуаеиоуаеиоуа", cyrillic_end)) \
        .otherwise(spell("bdfgklmnprstvzjh", "aeiouaeiouaeioua", latin_end))


def surrogate(value: Column, kind: Column, attempt: Column, key: str) -> Column:
    """The surrogate of a value at its n-th attempt."""
    noise = F.sha2(F.concat_ws("\u0001", F.lit(key), kind, value, attempt.cast("string")), 256)
    # Short formats can be used up, so late attempts get one more digit or letter each.
    more = F.substring(F.when(value.rlike(r"\d$"), F.translate(noise, "abcdef", "274961")).otherwise(F.translate(noise, "0123456789", "ghkmnprstw")),
                       F.lit(1), F.greatest(attempt - SAME_LENGTH, F.lit(0)))
    octets = [F.conv(F.substring(noise, F.lit(1 + 2 * k), F.lit(2)), 16, 10).cast("int") % 254 + 1 for k in range(4)]
    head, rest = F.regexp_extract(value, r"^(\+\d{1,3}(?=\D)|)", 1), F.regexp_replace(value, r"^\+\d{1,3}(?=\D)", "")
    cyrillic = value.rlike(r"\p{IsCyrillic}")
    digits = F.substring(F.repeat(noise, F.ceil(F.char_length(value) / 64).cast("int")), F.lit(1), F.char_length(value))
    return F.when(kind == "email", F.concat(same_format(F.regexp_extract(value, "^([^@]*@[^.]*)", 1), noise), F.lit(".example.com"))) \
        .when(kind == "phone", F.concat(head, same_format(rest, noise), more)) \
        .when(kind == "address", F.concat_ws(".", *[o.cast("string") for o in octets])) \
        .when(kind == "address6", F.concat_ws(":", F.lit("2001:db8"), *[F.substring(noise, F.lit(1 + 4 * k), F.lit(4)) for k in range(6)])) \
        .when(kind == "iban", with_account_check(F.concat(F.substring(value, F.lit(1), F.lit(2)),
                                                          same_format(F.substring(value, F.lit(3), F.char_length(value)), noise)))) \
        .when(kind == "other number", F.concat(same_format(value, noise), more)) \
        .when(kind == "card", with_check_digit(same_format(value, noise))) \
        .when(kind == "secret", F.when(value.rlike("[A-F]"), F.upper(digits)).otherwise(digits)) \
        .when(kind == "female", new_name(noise, attempt, "na/на", cyrillic)) \
        .when(kind == "male", new_name(noise, attempt, "ron/рон", cyrillic)) \
        .otherwise(new_name(noise, attempt, "ler/лер", cyrillic))


def assign_surrogates(values: DataFrame, key: str, female: Sequence[str] = FEMALE, male: Sequence[str] = MALE) -> DataFrame:
    """Give each distinct value a surrogate that no other value has and that is no value itself."""
    values = stage(values.where("value is not null").distinct(), "private-values")
    rows = values.withColumn("attempt", F.lit(0))
    while True:
        drawn = rows.withColumn("surrogate", surrogate(F.col("value"), kind_of(F.col("value"), female, male), F.col("attempt"), key))
        rank = F.row_number().over(Window.partitionBy("surrogate").orderBy("attempt", "value"))
        drawn = stage(drawn.withColumn("rank", rank)
                      .join(values.select(F.col("value").alias("surrogate"), F.lit(True).alias("real")).distinct(), "surrogate", "left")
                      .withColumn("again", (F.col("rank") > 1) | F.coalesce("real", F.lit(False))), "surrogates")
        if drawn.where("again").isEmpty():
            return drawn.select("value", "surrogate")
        rows = drawn.select("value", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def with_surrogates(docs: DataFrame, key: str, female: Sequence[str] = FEMALE, male: Sequence[str] = MALE) -> DataFrame:
    """Replace the personal data in the text column of ``docs``.

    Other columns pass through, and _replaced is added with the number of
    replacements, in place of a column of that name.  Null and empty texts stay as they are.  Repeated rows are
    treated alike.  Another ``key`` gives other surrogates.  ``female`` and
    ``male`` are the given names that reveal a name.
    """
    docs = docs.drop("_replaced")
    pattern, hint = patterns([*female, *male])
    text = F.col("text")
    has_any = F.coalesce(text.rlike(hint) & text.rlike(pattern), F.lit(False))
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    marks = [F.xxhash64("text").alias("_mark1"), F.xxhash64("text", F.lit(1)).alias("_mark2")]
    values = stage(docs.where(has_any).select(*marks, F.explode(F.array_distinct(found)).alias("value")).distinct(), "private-data")
    known = values.join(assign_surrogates(values.select("value"), key, female, male), "value") \
        .groupBy("_mark1", "_mark2").agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("_surrogates"))
    new = F.transform(found, lambda v: F.element_at("_surrogates", v))
    replaced = F.array_join(F.zip_with(F.split(text, pattern, -1), new, lambda between, s: F.concat(between, F.coalesce(s, F.lit("")))), "")
    dirty = docs.where(has_any).select("*", *marks).join(known, ["_mark1", "_mark2"]).withColumn("_replaced", F.size(found))
    return docs.where(~has_any).withColumn("_replaced", F.lit(0)) \
        .unionByName(dirty.withColumn("text", replaced).select(*docs.columns, "_replaced"))


def replace_private_data(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """Every document's text with surrogates for personal data."""
    docs = read_table(spark, folder, "documents")
    return with_surrogates(docs, key).select("doc_id", "text", F.col("_replaced").alias("n_replaced"))
