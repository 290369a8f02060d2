"""A plain-Python statement of the episode rule, used as a brute-force model."""


def scan_episodes(minutes, min_run=5, max_gap=10):
    """Episodes of a sorted slow-minute list (repeats kept) as (start, end) pairs."""
    m = list(minutes)
    out = []
    i = 0
    while i + min_run - 1 < len(m):
        if m[i + min_run - 1] == m[i] + min_run - 1:
            j = i + min_run - 1
            while j + 1 < len(m) and m[j + 1] - m[j] <= max_gap:
                j += 1
            out.append((m[i], m[j]))
            i = j + 1
        else:
            i += 1
    return out
