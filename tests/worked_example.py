"""A test dataset small enough to calculate the expected reports by hand."""

CUTOFF = 1487073600

COMMUNITIES = [
    (1, "alpha", True),
    (2, "beta", True),
    (3, "dot.com", False),
    (4, "empty", True),
    (5, "zero", True),
    (6, "Alpha", True),
]

SAMPLES = [
    (1, 1, 1487073599999, 100, 10),  # one millisecond before the cutoff
    (2, 1, 1487073600000, 100, 20),  # exactly at the cutoff
    (3, 1, 1487077199999, 300, 30),  # the last millisecond of that hour
    (4, 2, 1487073700000, 1000, 50),
    (5, 2, 1487073800000, 3000, None),  # contributes to the denominator only
    (6, 3, 1487077200000, 200, 100),  # inactive community
    (7, 5, 1487077300000, 0, 5),  # zero denominator
    (
        8,
        99,
        1487084400000,
        10,
        1,
    ),  # orphan in an hour with no samples from registered communities
    (9, 2, 1487073650000, None, 70),  # late arrival: high id, old timestamp
    (10, 99, 1487084500000, 10, 2),  # orphan with the highest id
]
