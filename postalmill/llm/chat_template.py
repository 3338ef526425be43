"""Format and parse conversation turns, escaping text to prevent special token injection."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHAR_REFERENCE_PREFIX = "&#"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format in which a turn is `start`, the role, a newline, the text, `end` and a newline.

    Markers and `reserved` tokens in a role or text are escaped by replacing their first character
    with a numeric character reference: `</s>` becomes `&#60;/s>`. `&#` is escaped the same way,
    which makes escaping reversible. All other text is unchanged.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    # Special tokens used by common tokenizers and chat formats.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        for token in (self.start, self.end, *self.reserved):
            if not token.strip("0123456789") or set(token) & set("&#;\n"):
                raise ValueError(
                    f"{token!r} could be confused with the template's own syntax"
                )

    def header(self, role: Column) -> Column:
        """Return the prefix that precedes a turn's text."""
        return F.concat(F.lit(self.start), self.escape(role, "\n"), F.lit("\n"))

    def footer(self) -> Column:
        """Return the suffix that follows a turn's text."""
        return F.lit(f"{self.end}\n")

    def escape(self, text: Column, *extra_tokens: str) -> Column:
        """Escape all special tokens in the text. Null becomes an empty string."""
        text = F.coalesce(text, F.lit(""))
        for token, escaped in self._escapes(*extra_tokens):
            text = F.replace(text, F.lit(token), F.lit(escaped))
        return text

    def unescape(self, text: Column, *extra_tokens: str) -> Column:
        """Restore the tokens replaced by `escape`."""
        for token, escaped in reversed(self._escapes(*extra_tokens)):
            text = F.replace(text, F.lit(escaped), F.lit(token))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (`role`, `text`) structs."""

        def parse_turn(raw_turn: Column) -> Column:
            role = F.substring_index(raw_turn, "\n", 1)
            length = F.length(raw_turn) - F.length(role) - len(self.end) - 2
            text = self.unescape(F.substring(raw_turn, F.length(role) + 2, length))
            return F.struct(self.unescape(role, "\n").alias("role"), text.alias("text"))

        raw_turns = F.split(formatted, rf"\Q{self.start}\E")
        return F.transform(F.array_remove(raw_turns, ""), parse_turn)

    def spanned_texts(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the text of each (`start`, `length`) span of UTF-8 bytes."""

        def extract_spans(data: Column) -> Column:
            def extract_text(span: Column) -> Column:
                position = span["start"].cast("int") + 1
                length = span["length"].cast("int")
                return self.unescape(F.substring(data, position, length).cast("string"))

            return F.transform(spans, extract_text)

        # Wrap the bytes in an array so the cast runs once rather than once per span.
        return F.flatten(F.transform(F.array(formatted.cast("binary")), extract_spans))

    def _escapes(self, *extra_tokens: str) -> list[tuple[str, str]]:
        tokens = dict.fromkeys(
            (
                _CHAR_REFERENCE_PREFIX,
                self.start,
                self.end,
                *self.reserved,
                *extra_tokens,
            )
        )
        return [
            (token, f"{_CHAR_REFERENCE_PREFIX}{ord(token[0])};{token[1:]}")
            for token in tokens
        ]
