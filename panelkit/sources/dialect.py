"""CSV dialect shared by all of the library's readers and writers."""

# RFC 4180 with a header. By default, Spark escapes quotes with a backslash, trims values on write,
# and treats NUL as an escape character.
CSV_WITH_HEADER_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Empty marker files that record whether any field in an output directory contains a line break.
LINE_BREAK_MARKERS = {False: "_LINE_BREAKS_NONE", True: "_LINE_BREAKS_SOME"}
