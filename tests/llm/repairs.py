"""Pure-Python reference implementation of conversation repair, and a synthetic conversation generator."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise, product

from foliopost.llm.conversation_repair import RepairConfig

SOUND = re.compile("(s?(ua)+)?")
UNFINISHED = re.compile("s?(ua)*u?")
SPEAKER_ROLES = ("user", "assistant")


def generate_turns(
    rng: random.Random, conv_id: int | None, n_turns: int
) -> list[tuple]:
    """Generate random turns drawn from every defect type, with missing, duplicate and null turn numbers."""
    roles = [*SPEAKER_ROLES * 5, "system", "system", "tool", "User", "agent", "", None]
    texts = [
        None,
        "",
        " \t\n",
        "Yes.",
        "Yes.",
        "cut of",
        "é ",
        *["Fine {}!\r\n", "Well {}.", "So {}?"] * 4,
        "and {}",
    ]
    turn_numbers = rng.choices([None, *range(-2, 2 * n_turns)], k=n_turns)
    sampled_texts = (rng.choice(texts) for _ in turn_numbers)
    return [
        (conv_id, turn, rng.choice(roles), text and text.format(turn))
        for turn, text in zip(turn_numbers, sampled_texts)
    ]


def diagnose_turns(rows: list[tuple]) -> dict[int | None, list[tuple]]:
    """Group turns by conversation as ordered (turn number, role, text, first defect) tuples."""
    conversations = defaultdict(list)
    filled_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    for conv_id, turn, role, text in sorted(
        filled_rows, key=lambda row: (row[1] is not None, *row[1:])
    ):
        stripped = re.sub(r"[\x20\x09-\x0D]", "", text)
        seen = [row[1:3] for row in conversations[conv_id]]
        defects = {
            "blank": not stripped,
            "duplicate": (role, text) in seen,
            "truncated": stripped[-1:] not in ".!?",
        }
        conversations[conv_id].append(
            (turn, role, text, next(filter(defects.get, defects), None))
        )
    return conversations


def choices(turn: tuple, config: RepairConfig) -> list[tuple]:
    """Return (cost, audit code, resulting turns) for each edit allowed on a turn."""
    _, role, text, defect = turn
    penalty = config.truncated * (defect == "truncated")
    retaining_edits = [
        (penalty, "K", ((role, text),)),
        *(
            (penalty + config.rerole, "R", ((new_role, text),))
            for new_role in SPEAKER_ROLES
        ),
    ]
    return [(config.delete, "D", ())] + retaining_edits * (
        defect in (None, "truncated")
    )


def enumerate_insertions(config: RepairConfig, max_insertions: int) -> list[tuple]:
    role_sequences = (
        roles
        for count in range(max_insertions + 1)
        for roles in product(SPEAKER_ROLES, repeat=count)
    )
    return [
        (
            config.insert * len(roles),
            "I" * len(roles),
            tuple((role, "") for role in roles),
        )
        for roles in role_sequences
    ]


def concat_edits(*edits: tuple) -> tuple:
    costs, audits, turns = zip(*edits)
    return sum(costs), "".join(audits), sum(turns, ())


def role_initials(edits: tuple) -> str:
    return "".join(role[:1] or "?" for role, _ in edits[2])


def repair_by_brute_force(
    turns: list[tuple], config: RepairConfig = RepairConfig()
) -> tuple:
    insertions = enumerate_insertions(config, 1)
    scripts = product(
        insertions,
        *(options for turn in turns for options in (choices(turn, config), insertions))
    )
    return min(
        edits
        for edits in (concat_edits(*script) for script in scripts)
        if SOUND.fullmatch(role_initials(edits))
    )


def repair_by_dynamic_programming(
    turns: list[tuple], config: RepairConfig = RepairConfig()
) -> tuple:
    """Find the optimal repair by keeping the minimum (cost, full audit string) per last role after each turn."""
    best, insertions = [(0, "", ())], enumerate_insertions(config, 2)
    for turn in turns:
        candidates = sorted(
            (
                concat_edits(*parts)
                for parts in product(best, insertions, choices(turn, config))
            ),
            reverse=True,
        )
        best = {
            role_initials(edits)[-1:]: edits
            for edits in candidates
            if UNFINISHED.fullmatch(role_initials(edits))
        }.values()
    return min(
        edits
        for edits in (concat_edits(*parts) for parts in product(best, insertions))
        if SOUND.fullmatch(role_initials(edits))
    )


def build_expected_report(
    turns: list[tuple], config: RepairConfig = RepairConfig()
) -> tuple:
    turn_numbers = {turn[0] for turn in turns} - {None}
    defect_counts = Counter(turn[3] for turn in turns)
    n_missing = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(turns)
    )
    cost, audit, repaired = repair_by_dynamic_programming(turns, config)
    digest = sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (
        n_missing,
        defect_counts["blank"],
        defect_counts["duplicate"],
        defect_counts["truncated"],
        n_invalid_transitions,
        cost,
        audit,
        digest,
    )
