"""Cause rules for abnormal photos on frames the test paints."""

from __future__ import annotations

from shelfscope.operators import causes
from shelfscope.plans import reviews
from tests.helpers import WHITE, bars, files_df, frame, paint, qr_markers


def test_cause_rules(spark):
    dark = bars([20, 80]) // 6
    glare = bars([20, 80])
    paint(glare, 0, 100, 320, 60, WHITE)
    images = {
        1: (240, 320, 3, b"\x00"),                     # unreadable
        2: qr_markers(frame(), count=2),               # finder marks without a full code
        3: dark,                                       # too little light
        4: glare,                                      # large near-white area
        5: bars([10, 40, 70, 100], h=14, w=120, width=200, height=150),   # small frame
        6: frame(colour=(180, 180, 180)),              # no orange at all
        7: bars([20, 80, 140]),                        # three bars: shelf cut off
    }
    patches = frame(colour=(180, 180, 180))
    for x in range(10, 300, 40):                       # orange patches, none shaped like a bar
        for y in range(10, 220, 40):
            paint(patches, x, y, 10, 10, (0, 128, 255))
    images[8] = patches
    rows = {r.file_id: r for r in causes.abnormal_causes(
        reviews.abnormal_measures(files_df(spark, images))).collect()}
    got = {k: rows[k].reason_code for k in rows}
    assert got == {1: None, 2: causes.QR_UNREADABLE, 3: causes.DARK, 4: causes.GLARE,
                   5: causes.LOW_RESOLUTION, 6: causes.NOT_A_SHELF, 7: causes.PARTIAL_SHELF,
                   8: causes.OBSTRUCTION}
