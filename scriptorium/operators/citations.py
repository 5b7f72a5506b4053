"""Citation items to wiki citation templates.

An item becomes an ordered list of (key, value) template properties built
with array expressions: the template name from the item type, credits
from the creators, zero-padded dates, two-letter language codes and
identifiers.  Rendering keeps non-empty properties in first-assignment
order, one CRLF-terminated line each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.operators.pnx import citation_date

# ISO 639 language codes, one language per line in two-letter order:
# ISO 639-1 code, ISO 639-2 terminological code, and the bibliographic code
# where it differs.
ISO_639 = """
aa aar
ab abk
ae ave
af afr
ak aka
am amh
an arg
ar ara
as asm
av ava
ay aym
az aze
ba bak
be bel
bg bul
bh bih
bi bis
bm bam
bn ben
bo bod tib
br bre
bs bos
ca cat
ce che
ch cha
co cos
cr cre
cs ces cze
cu chu
cv chv
cy cym wel
da dan
de deu ger
dv div
dz dzo
ee ewe
el ell gre
en eng
eo epo
es spa
et est
eu eus baq
fa fas per
ff ful
fi fin
fj fij
fo fao
fr fra fre
fy fry
ga gle
gd gla
gl glg
gn grn
gu guj
gv glv
ha hau
he heb
hi hin
ho hmo
hr hrv
ht hat
hu hun
hy hye arm
hz her
ia ina
id ind
ie ile
ig ibo
ii iii
ik ipk
io ido
is isl ice
it ita
iu iku
ja jpn
jv jav
ka kat geo
kg kon
ki kik
kj kua
kk kaz
kl kal
km khm
kn kan
ko kor
kr kau
ks kas
ku kur
kv kom
kw cor
ky kir
la lat
lb ltz
lg lug
li lim
ln lin
lo lao
lt lit
lu lub
lv lav
mg mlg
mh mah
mi mri mao
mk mkd mac
ml mal
mn mon
mr mar
ms msa may
mt mlt
my mya bur
na nau
nb nob
nd nde
ne nep
ng ndo
nl nld dut
nn nno
no nor
nr nbl
nv nav
ny nya
oc oci
oj oji
om orm
or ori
os oss
pa pan
pi pli
pl pol
ps pus
pt por
qu que
rm roh
rn run
ro ron rum
ru rus
rw kin
sa san
sc srd
sd snd
se sme
sg sag
si sin
sk slk slo
sl slv
sm smo
sn sna
so som
sq sqi alb
sr srp
ss ssw
st sot
su sun
sv swe
sw swa
ta tam
te tel
tg tgk
th tha
ti tir
tk tuk
tl tgl
tn tsn
to ton
tr tur
ts tso
tt tat
tw twi
ty tah
ug uig
uk ukr
ur urd
uz uzb
ve ven
vi vie
vo vol
wa wln
wo wol
xh xho
yi yid
yo yor
za zha
zh zho chi
zu zul
"""
# Three-letter codes left unchanged although ISO 639-1 has a code for them.
KEEP_THREE_LETTER = ["ave", "lub", "nbl", "nde", "oji"]


def three_to_two() -> dict[str, str]:
    """Three-letter (both forms) -> two-letter codes, minus the kept ones."""
    out = {}
    for entry in ISO_639.splitlines():
        parts = entry.split()
        if parts:
            for three in parts[1:]:
                if three not in KEEP_THREE_LETTER:
                    out[three] = parts[0]
    return out


def two_letter_language(code: Column) -> Column:
    """ISO 639-1 code of a three-letter code; unknown codes pass through."""
    table = three_to_two()
    mapping = F.create_map(*[F.lit(x) for kv in sorted(table.items()) for x in kv])
    return F.coalesce(F.element_at(mapping, code), code)


# Citation item types -> wiki citation templates; others use 'Cite'.
TEMPLATES = {
    "book": "Cite book", "bookSection": "Cite book", "manuscript": "Cite book",
    "journalArticle": "Cite journal",
    "magazineArticle": "Cite news", "newspaperArticle": "Cite news",
    "thesis": "Cite paper", "presentation": "Cite paper",
    "report": "Cite conference", "conferencePaper": "Cite conference",
    "encyclopediaArticle": "Cite encyclopedia", "dictionaryEntry": "Cite encyclopedia",
    "webpage": "Cite web", "blogPost": "Cite web", "forumPost": "Cite web",
    "film": "Cite video", "videoRecording": "Cite video",
    "tvBroadcast": "Cite episode", "radioBroadcast": "Cite episode", "podcast": "Cite podcast",
    "interview": "Cite interview", "email": "Cite email",
}

# Where editors and translators are credited: template (or item type), role, property, and
# what follows one name or several.  An empty template stands for all that have no rule.
CREDIT_RULES = [
    ("bookSection", "editor", "editors", " (ed.)", " (eds.)"),
    ("Cite conference", "editor", "editors", " (ed.)", " (eds.)"),
    ("Cite encyclopedia", "editor", "editors", " (ed.)", " (eds.)"),
    ("Cite book", "editor", "others", " (ed.)", " (eds.)"),
    ("", "editor", "coauthors", " (ed.)", " (eds.)"),
    ("bookSection", "translator", "others", " (trans.)", " (trans.)"),
    ("Cite book", "translator", "others", " (trans.)", " (trans.)"),
    ("Cite interview", "interviewer", "interviewer", "", ""),
    ("Cite interview", "translator", "cointerviewers", "", ""),
    ("Cite interview", "editor", "others", " (ed.)", " (eds.)"),
    ("", "translator", "coauthors", " (trans.)", " (trans.)"),
]
# The property that names what an item appears in.
CONTAINERS = {"Cite journal": "journal", "Cite conference": "booktitle", "Cite encyclopedia": "encyclopedia"}
INTERVIEWEES = 4


def template_of(item_type: Column) -> Column:
    table = F.create_map(*[F.lit(x) for kv in TEMPLATES.items() for x in kv])
    return F.coalesce(F.try_element_at(table, item_type), F.lit("Cite"))


def prop(key: str, value: Column) -> Column:
    return F.struct(F.lit(key).alias("key"), value.alias("value"))


def _name(p: Column) -> Column:
    return F.when(p["single_field"], p["last"]).otherwise(F.concat_ws(" ", p["first"], p["last"]))


def _inverted(p: Column) -> Column:
    return F.when(p["single_field"], p["last"]).otherwise(F.concat_ws(", ", p["last"], p["first"]))


def credits(creators: Column, item_type: Column) -> Column:
    """Credit properties by item type.

    Recordings list everyone as 'Last, First (role)' in ``people`` and
    broadcasts as 'First Last (role)' in ``credits``.  Other items take
    last and first of the first author and the other authors as coauthors;
    interviews take up to four people interviewed.  Editors, translators and
    interviewers go where CREDIT_RULES say; contributors are left out.
    """
    template = template_of(item_type)
    everyone = item_type.isin("audioRecording", "film", "videoRecording", "tvBroadcast", "radioBroadcast")
    interview, email = template == "Cite interview", template == "Cite email"

    def with_role(name):
        return lambda p: F.concat(name(p), F.lit(" ("), p["role"], F.lit(")"))

    def names(people: Column) -> Column:
        return F.array_join(F.transform(people, _name), ", ")

    def of_role(role: str) -> Column:
        return F.filter(creators, lambda p: p["role"] == role)

    def rule(role: str) -> Column:
        rules = {kind: F.struct(F.lit(key).alias("key"), F.lit(one).alias("one"), F.lit(several).alias("several"))
                 for kind, r, key, one, several in CREDIT_RULES if r == role}
        found = F.create_map(*[x for kind, value in rules.items() for x in (F.lit(kind), value)])
        return F.coalesce(*[F.try_element_at(found, kind) for kind in (item_type, template, F.lit(""))])

    def credited(key: str) -> Column:
        """Everyone whose rule names the property."""
        roles = [r for r in ("interviewer", "editor", "translator") if any(rule_[1:3] == (r, key) for rule_ in CREDIT_RULES)]
        texts = []
        for role in roles:
            people, found = of_role(role), rule(role)
            if role == key:  # a single person; the others have a property of their own
                people = F.slice(people, 1, 1)
            mark = F.when(F.size(people) > 1, found["several"]).otherwise(found["one"])
            texts.append(F.when((found["key"] == key) & (F.size(people) > 0), F.concat(names(people), mark)))
        return F.concat_ws(", ", *texts)

    left_out = F.when(interview, F.array(*map(F.lit, ("editor", "translator", "contributor", "interviewer")))).when(
        email, F.array(*map(F.lit, ("editor", "translator", "contributor", "interviewer", "interviewee")))).otherwise(
        F.array(*map(F.lit, ("editor", "translator", "contributor"))))
    authors = F.filter(creators, lambda p: ~F.array_contains(left_out, p["role"]))
    further = F.slice(authors, F.lit(2), F.greatest(F.size(authors), F.lit(1)))
    more_interviewers = F.slice(of_role("interviewer"), F.lit(2), F.greatest(F.size(of_role("interviewer")), F.lit(1)))
    plain = ~everyone & ~email
    first = F.get(authors, 0)
    interviewees = [prop(f"{part}{i + 1}", F.when(interview, F.get(authors, i)[part]))
                    for i in range(1, INTERVIEWEES) for part in ("last", "first")]
    broadcast = template == "Cite episode"
    return F.array(
        prop("people", F.when(everyone & ~broadcast, F.array_join(F.transform(creators, with_role(_inverted)), "; "))),
        prop("credits", F.when(broadcast, F.array_join(F.transform(creators, with_role(_name)), ", "))),
        prop("author", F.when(email & (F.size(authors) > 0), F.concat_ws(", ", _inverted(first), F.nullif(names(further), F.lit(""))))),
        prop("interviewer", F.when(interview, credited("interviewer"))),
        prop("cointerviewers", F.when(interview, F.concat_ws(
            ", ", F.nullif(names(more_interviewers), F.lit("")), F.nullif(credited("cointerviewers"), F.lit(""))))),
        prop("last", F.when(plain, first["last"])),
        prop("first", F.when(plain, first["first"])),
        *interviewees,
        prop("editors", F.when(plain, credited("editors"))),
        prop("coauthors", F.when(plain & ~interview, F.concat_ws(
            ", ", F.nullif(names(further), F.lit("")), F.nullif(credited("coauthors"), F.lit(""))))),
        prop("others", F.when(plain, credited("others"))))


def identifiers_from_text(extra: Column, url: Column) -> tuple[Column, Column, Column]:
    """(pmid, pmcid, jstor): PubMed ids from 'PMID:' / 'PMCID:' lines, else the URL."""
    def pick(text, pat):
        return F.when(F.regexp_extract(text, pat, 1) != "", F.regexp_extract(text, pat, 1))
    pmid = F.coalesce(pick(extra, r"(?m)^\s*PMID:\s*([0-9]+)"), pick(url, r"ncbi\.nlm\.nih\.gov/pubmed/([0-9]+)"))
    pmcid = F.coalesce(pick(extra, r"(?m)^\s*PMCID:\s*(?:PMC)?([0-9]+)"), pick(url, r"/pmc/articles/PMC([0-9]+)"))
    jstor = pick(url, r"jstor\.org/stable/([0-9]+)")
    return pmid, pmcid, jstor


def citation_fields(items: DataFrame) -> DataFrame:
    """item_id, template, properties (ordered key/value structs) of each item."""
    template = template_of(F.col("item_type"))
    container = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for kv in CONTAINERS.items() for x in kv]), template),
                           F.lit("work"))
    chapter = F.coalesce(F.col("item_type") == "bookSection", F.lit(False))
    pmid, pmcid, jstor = identifiers_from_text(F.col("abstract"), F.col("url"))
    access = F.col("access_date") if "access_date" in items.columns else F.lit(None).cast("string")
    props = F.concat(
        credits(F.col("creators"), F.col("item_type")),
        F.array(
            prop("title", F.when(chapter, F.col("publication")).otherwise(F.col("title"))),
            prop("chapter", F.when(chapter, F.col("title"))),
            prop("edition", F.col("edition")),
            F.struct(container.alias("key"), F.when(~chapter, F.col("publication")).alias("value")),
            prop("volume", F.col("volume")),
            prop("issue", F.col("issue")),
            prop("pages", page_range(F.col("pages"))),
            prop("series", F.col("series")),
            prop("publisher", F.col("publisher")),
            prop("location", F.col("place")),
            prop("date", citation_date(F.col("date"))),
            prop("language", two_letter_language(F.col("language"))),
            prop("isbn", F.col("isbn")),
            prop("issn", F.col("issn")),
            prop("doi", F.col("doi")),
            prop("pmid", pmid),
            prop("pmc", pmcid),
            prop("jstor", jstor),
            # A URL is cited only together with the date it was accessed.
            prop("url", F.when(access.isNotNull() & ~chapter, F.col("url"))),
            prop("chapterurl", F.when(access.isNotNull() & chapter, F.col("url"))),
            prop("accessdate", access)))
    return items.select(F.col("item_id"), template.alias("template"), props.alias("properties"))


def page_range(pages: Column) -> Column:
    """The first non-digit run of a page statement becomes an en dash ('12-15' -> '12–15')."""
    return F.regexp_replace(pages, r"^([0-9]*)[^0-9]+", "$1–")


def template_text(template: Column, properties: list[tuple[str, Column]]) -> Column:
    """Template text of fixed properties, one '| name = value' line each; empty ones are left out."""
    lines = [F.concat(F.lit(f"\r\n| {name} = "), F.nullif(value, F.lit(""))) for name, value in properties]
    return F.concat(F.lit("{{"), template, F.concat_ws("", *lines), F.lit("\r\n}}"))


def render(template: Column, properties: Column) -> Column:
    """Wiki text: the template line, one '| key = value' line per non-empty
    property (first assignment wins), and the closing braces, CRLF-separated."""
    kept = F.filter(properties, lambda p: p["value"].isNotNull() & (p["value"] != ""))
    first = F.filter(kept, lambda p, i: ~F.exists(F.slice(kept, 1, i), lambda q: q["key"] == p["key"]))
    lines = F.transform(first, lambda p: F.concat(F.lit("| "), p["key"], F.lit(" = "), p["value"]))
    return F.concat(F.lit("{{"), template, F.lit("\r\n"), F.array_join(lines, "\r\n"),
                    F.when(F.size(lines) > 0, F.lit("\r\n")).otherwise(F.lit("")), F.lit("}}\r\n"))


def render_citations(fields: DataFrame) -> DataFrame:
    """item_id, wikitext (items are separated by a blank line when concatenated)."""
    return fields.select("item_id", render(F.col("template"), F.col("properties")).alias("wikitext"))
