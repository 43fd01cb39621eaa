import numpy as np

from stockpulse.llm import gru, language


def test_gradients_match_numerical_ones():
    rng = np.random.default_rng(7)
    p = {k: v.astype(np.float64) + 0.1 * rng.normal(size=v.shape) for k, v in gru.initial(rng, 3, 4).items()}
    x, weight = rng.normal(size=(5, 3, 2)), rng.normal(size=(5, 8, 2))

    def loss():
        return float((gru.both_states(x, p) * weight).sum())

    keep = {}
    gru.both_states(x, p, keep)
    grads, dx = gru.backward(x, weight, p, keep)
    for array, grad in [(p[k], grads[k]) for k in p] + [(x, dx)]:
        for at in list(np.ndindex(array.shape))[::3]:
            old, step = array[at], 1e-2
            array[at] = old + step
            up = loss()
            array[at] = old - step
            down = loss()
            array[at] = old
            assert abs((up - down) / (2 * step) - grad[at]) < 2e-3 * max(1, abs(grad[at])), at


def test_long_texts_are_read_in_batches():
    texts = ["the cat and the dog " * 30, "", "der Hund und die Katze " * 500, "x"]
    model = language.train([(t, lang) for lang, t in (("en", texts[0]), ("de", texts[2])) for _ in range(20)])
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    whole = language.probabilities(data, bounds, model)
    assert np.allclose(whole, language.probabilities(data, bounds, model, batch=7), atol=1e-5) and not whole[1].any()
    assert np.allclose(whole[[0, 2, 3]].sum(1), 1, atol=1e-4)
