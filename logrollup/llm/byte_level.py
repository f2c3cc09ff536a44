"""Take texts apart where a byte-level tokenizer does, so that words seen before can be looked up."""

from __future__ import annotations

import re

#: White space other than the space and the line end.
_OTHER_SPACE = re.compile("[" + "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n") + "]")
#: White space next to a space or at the end, which a tokenizer may read together.
_UNEVEN_SPACE = re.compile(r"\s |\s$| \s")
#: A comma or full stop that does not directly follow a letter or digit.
_OTHER_STOP = re.compile(r"[,.][ \n](?<=[\W_][,.][ \n])")


def words_apart(text: str) -> list[str] | None:
    """The parts of a text that are tokenized independently of each other, or None if that isn't certain.

    A space begins the part after it. Commas, full stops and line ends between words are parts of
    their own, which leaves fewer distinct words. Plain searches rule out most texts' odd cases, as
    patterns over all white space take longer than everything else here.
    """
    if "\0" in text or "  " in text or "\n " in text or " \n" in text or text.endswith((" ", "\n")):
        return None
    other_space = _OTHER_SPACE.search(text)
    if other_space and _UNEVEN_SPACE.search(text):
        return None
    if not _OTHER_STOP.search(text):
        text = text.replace(", ", "\0, ").replace(". ", "\0. ")
        if "\n" in text and not (other_space or "\n\n" in text or text.startswith((" ", "\n"))):
            text = text.replace(",\n", "\0,\n").replace(".\n", "\0.\n").replace("\n", "\0\n\0")
    return text.replace(" ", "\0 ").split("\0")
