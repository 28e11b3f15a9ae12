"""Line-in, line-out word mapper: one ``word<TAB>1`` line per token.

Tokens are maximal runs of characters other than ASCII white space.
"""

import re
import sys

TOKEN = re.compile(rb"[^ \t\n\r\x0b\x0c]+")

for raw in sys.stdin.buffer:
    for word in TOKEN.findall(raw.rstrip(b"\n")):
        sys.stdout.buffer.write(word + b"\t1\n")
