"""Links from published names to operators, against a comparison of all pairs."""

import random

from quarterbook.plans import linking


def expected(name, state, operators):
    own, found = set(linking.name_words(name)), []
    for operator_id, other, other_state in operators:
        words = set(linking.name_words(other))
        if own and len(own & words) / len(own | words) >= 0.5:
            found.append((len(own & words) / len(own | words), other_state, operator_id))
    best = [f for f in found if f[0] == max(s for s, _, _ in found)]
    best = [f for f in best if state and f[1] == state.strip().upper()] or best
    return best[0][2] if len(best) == 1 else None, best[0][0] if best else None, len(best)


def test_names_are_linked_as_by_comparing_all_pairs(spark):
    assert linking.name_words(" Saúde-Vida  LTDA., saude 2") == ["2", "LTDA", "SAUDE", "VIDA"]
    rng, words = random.Random(3), "SAUDE VIDA PLANO LTDA NORTE SUL BOA UNIAO".split()  # made-up names
    operators = [(str(i), " ".join(rng.choices(words, k=rng.randint(1, 5))), rng.choice(["SP", "RJ", None])) for i in range(60)] + [("x", None, "SP")]
    names = [" ".join(rng.choices([*words, "INCORPORADA"], k=rng.randint(1, 5))).title() for _ in range(150)] + [None, "", "--", "vída"]
    rows = [(i, n, rng.choice(["SP", " rj ", None, "AC"])) for i, n in enumerate(names)]
    summaries = spark.createDataFrame(rows, "line_id long, razao_social string, uf string")
    registry = spark.createDataFrame(operators, "operator_id string, legal_name string, state string")
    found = {r.line_id: (r.operator_id, r.similarity, r.candidates) for r in linking.link_summaries(summaries, registry).collect()}
    assert found == {i: expected(n, s, operators) for i, n, s in rows}
