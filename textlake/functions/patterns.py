"""Regular expressions and lookup values that fix the text semantics.

They are Java regular expressions, evaluated by Spark's built-in functions. Each tokenizer is
given twice: as the token pattern that defines it, and as the separator pattern it is run with.
Splitting on runs of separators and dropping the empty pieces yields exactly the maximal runs of
token characters, and Spark's ``split`` does it several times faster than ``regexp_extract_all``.
"""

# Raw and cleaned words: runs of characters other than Unicode white space. Python's str.split()
# also treats the four separator controls 0x1C-0x1F as white space, so they are listed as well.
WHITESPACE_TOKEN = r"(?U)[^\s\x1c-\x1f]+"
WHITESPACE_SEPARATOR = r"(?U)[\s\x1c-\x1f]+"

# The cleaning alphabet after lower-casing: a-z, these accented letters and the hyphen.
CLEAN_ALPHABET = "a-zàáâãçèéêìíòóôõùú-"
CLEAN_OUTSIDE_ALPHABET = f"[^{CLEAN_ALPHABET}]"

# Word tokens: everything except tab, newline and the ASCII ranges 0x20-0x26, 0x28-0x2F,
# 0x3A-0x40, 0x5B-0x60 and 0x7B-0x7E, so the apostrophe (0x27) stays inside words.
WORD_TOKEN = r"[^\t\n\x20-\x26\x28-\x2f\x3a-\x40\x5b-\x60\x7b-\x7e]+"
WORD_SEPARATOR = r"[\t\n\x20-\x26\x28-\x2f\x3a-\x40\x5b-\x60\x7b-\x7e]+"

# TF-IDF terms: two or more Unicode letters, digits or underscores.
TERM_TOKEN = r"[\p{L}\p{N}_]{2,}"
TERM_SEPARATOR = r"[^\p{L}\p{N}_]+"
TERM_MIN_CHARS = 2

# Markup removed by strip_html: script and style elements with their content, comments, and any
# '<' followed by a letter, '/' or '!' up to the next '>'. Case-insensitive, across lines.
HTML_MARKUP = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[a-z/!][^>]*>"

# Entities decoded by strip_html, in this order; &amp; comes last on purpose.
HTML_ENTITIES = (
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&nbsp;", "\u00a0"),
    ("&copy;", "©"),
    ("&middot;", "·"),
    ("&amp;", "&"),
)
