"""Line-in, line-out word reducer: sums the counts of each run of equal keys.

Input lines are ``word<TAB>count`` sorted by word, so all lines of a word
arrive together; one ``word<TAB>total`` line is written per run.
"""

import sys
from itertools import groupby

lines = (raw.rstrip(b"\n").rpartition(b"\t") for raw in sys.stdin.buffer)
for word, run in groupby(lines, key=lambda fields: fields[0]):
    sys.stdout.buffer.write(b"%s\t%d\n" % (word, sum(int(count) for _, _, count in run)))
