"""N-Triples term grammar and term-cleaning expressions.

All functions return :class:`pyspark.sql.Column` expressions, so they run
inside whole-stage code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-known vocabulary IRIs, as written in N-Triples.
RDF_TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
RDFS_LABEL = "<http://www.w3.org/2000/01/rdf-schema#label>"
RDFS_SUBCLASS_OF = "<http://www.w3.org/2000/01/rdf-schema#subClassOf>"
RDFS_DOMAIN = "<http://www.w3.org/2000/01/rdf-schema#domain>"
RDFS_RANGE = "<http://www.w3.org/2000/01/rdf-schema#range>"
OWL_OBJECT_PROPERTY = "<http://www.w3.org/2002/07/owl#ObjectProperty>"
OWL_DATATYPE_PROPERTY = "<http://www.w3.org/2002/07/owl#DatatypeProperty>"

# The same IRIs after cleaning (angle brackets and http:// removed).
LABEL = "www.w3.org/2000/01/rdf-schema#label"
XSD = "www.w3.org/2001/XMLSchema#"

UNTYPED = "untyped"

# Term patterns (Java regular expressions).  Quantifiers inside literals are
# possessive so that very long literals cannot blow the regex stack.
IRI_PATTERN = r"<[^>]*>"
BLANK_PATTERN = r'_:[^\s<>"#]*[^\s<>"#.]'
QUOTED_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
LITERAL_PATTERN = QUOTED_PATTERN + r"(?:\^\^<[^>]*>|@[A-Za-z0-9-]+)?"
STATEMENT_PATTERN = (
    r"^[ \t]*(" + IRI_PATTERN + "|" + BLANK_PATTERN + r")"
    r"[ \t]*(" + IRI_PATTERN + r")"
    r"[ \t]*(" + IRI_PATTERN + "|" + BLANK_PATTERN + "|" + LITERAL_PATTERN + r")"
    r"[ \t]*\.[ \t]*(?:#.*)?\z"
)
BLANK_LINE_PATTERN = r"^[ \t]*\z"
COMMENT_LINE_PATTERN = r"^[ \t]*#"


def clean_iri(term: Column) -> Column:
    """Remove every ``<`` and ``>``, then every ``http://`` (``https://`` stays)."""
    return F.replace(F.translate(term, "<>", ""), F.lit("http://"), F.lit(""))


def quoted_part(term: Column) -> Column:
    """The quoted part of a literal term, quotes included; '' for other terms."""
    return F.regexp_extract(term, "^(" + QUOTED_PATTERN + ")", 1)


def literal_text(term: Column) -> Column:
    """Text between a literal's quotes, escapes left as written; null otherwise."""
    return F.when(
        term.startswith('"'), F.regexp_extract(term, "^\"((?:[^\"\\\\]++|\\\\.)*+)\"", 1)
    )


def clean_object(term: Column) -> Column:
    """Clean an object term.

    IRIs and blank nodes are cleaned as by :func:`clean_iri`.  A literal keeps
    its quoted text unchanged; only its ``^^<datatype>`` suffix is cleaned, and
    a language tag stays.
    """
    quoted = quoted_part(term)
    suffix = term.substr(F.length(quoted) + 1, F.length(term))
    return F.when(term.startswith('"'), F.concat(quoted, clean_iri(suffix))).otherwise(
        clean_iri(term)
    )


def clean_property(term: Column) -> Column:
    """Clean a property term; ``rdf:type`` becomes null, marking a type assertion."""
    return F.when(term == F.lit(RDF_TYPE), F.lit(None).cast("string")).otherwise(clean_iri(term))


def object_kind(term: Column) -> Column:
    """Kind of a raw object term: iri, blank, lang, typed or plain."""
    return (
        F.when(term.startswith("<"), F.lit("iri"))
        .when(term.startswith("_:"), F.lit("blank"))
        .when(term.rlike(r'"@[A-Za-z0-9-]+$'), F.lit("lang"))
        .when(term.rlike(r'"\^\^<[^>]*>$'), F.lit("typed"))
        .otherwise(F.lit("plain"))
    )


def is_resource(term: Column) -> Column:
    """True for IRI and blank-node terms (raw), false for literals."""
    return term.startswith("<") | term.startswith("_:")


def language_tag(term: Column) -> Column:
    """Language tag of a raw literal term, as written; null when it has none."""
    tag = F.regexp_extract(term, r'"@([A-Za-z0-9-]+)$', 1)
    return F.when(term.startswith('"') & (tag != ""), tag)


def datatype_iri(term: Column) -> Column:
    """Cleaned datatype IRI of a raw typed literal; null for other terms."""
    dt = F.regexp_extract(term, r'"\^\^(<[^>]*>)$', 1)
    return F.when(term.startswith('"') & (dt != ""), clean_iri(dt))


def cleaned_datatype(cleaned: Column) -> Column:
    """Datatype of a cleaned literal (``"12"^^www.w3.org/...#int``); null otherwise."""
    dt = F.regexp_extract(cleaned, r'"\^\^([^"]*)$', 1)
    return F.when(cleaned.startswith('"') & (dt != ""), dt)


def cleaned_text(cleaned: Column) -> Column:
    """Quoted text of a cleaned literal, without its quotes; null for non-literals."""
    return literal_text(cleaned)


def xsd_local_name(datatype: Column) -> Column:
    """Local name of an XML Schema datatype (``int`` for ``...XMLSchema#int``)."""
    return F.when(datatype.startswith(XSD), F.substring_index(datatype, "#", -1))


# Escapes of literals: named characters, and code points other than halves of surrogate pairs.
_ESCAPES = (
    r"\\u(?![dD][89a-fA-F])[0-9A-Fa-f]{4}"
    r"|\\U(?:0000(?![dD][89a-fA-F])|000[1-9A-Fa-f]|0010)[0-9A-Fa-f]{4}"
    r"|\\[tbnrf\"'\\]"
)


def unescape(text: Column) -> Column:
    """Literal text with its escapes decoded (``\\n``, ``\\"``, ``\\u00e9``, ``\\U0001f600``); unknown ones stay."""
    parts = F.regexp_extract_all(text, F.lit(_ESCAPES + r"|[^\\]++|\\"), F.lit(0))

    def decoded(part: Column) -> Column:
        code = F.decode(F.unhex(F.lpad(F.substring(part, 3, 8), 8, "0")), "UTF-32")
        return (
            F.when(part.rlike(r"^\\[uU]"), code)
            .when(part.startswith("\\") & (F.length(part) == 2), F.translate(F.substring(part, 2, 1), "tbnrf", "\t\b\n\r\f"))
            .otherwise(part)
        )

    return F.when(text.contains("\\"), F.array_join(F.transform(parts, decoded), "")).otherwise(text)
