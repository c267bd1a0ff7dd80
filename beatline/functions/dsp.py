"""NumPy kernels for the signal maths, vectorised across many signals at once.

Every kernel takes a 2-D float64 matrix with one signal per row (all rows the
same length) and returns a matrix, so a pandas UDF can stack an Arrow batch of
equally long signals and run each step once per batch instead of once per row.
The arithmetic of each row is exactly that of a scalar implementation: the same
coefficients, the same order of operations.
"""

from __future__ import annotations

import numpy as np

# Order-4 Butterworth band-pass, 0.5 to 45 Hz at 360 Hz: numerator (b) and
# denominator (a) of the digital filter obtained by the bilinear transform with
# pre-warped cut-offs. The filter is ill-conditioned (largest pole 0.9967), so
# these literals are used as they are and never re-derived or rearranged.
BANDPASS_B = np.array([
    0.009838040642253153, 0.0, -0.03935216256901261, 0.0, 0.059028243853518916,
    0.0, -0.03935216256901261, 0.0, 0.009838040642253153,
])
BANDPASS_A = np.array([
    1.0, -5.969013162305496, 15.62837254094754, -23.55532324838428, 22.44509385680923,
    -13.87525974429702, 5.432180195365809, -1.229483166706332, 0.12343272952296531,
])

# Samples of odd extension added at each end before zero-phase filtering:
# three times the number of filter coefficients.
PAD_LEN = 3 * len(BANDPASS_B)

# Shortest signal the zero-phase filter accepts (it must be longer than PAD_LEN).
MIN_SIGNAL_LEN = PAD_LEN + 1

# Daubechies-4 decomposition low-pass filter.
DB4_LO = np.array([
    -0.010597401785069032, 0.0328830116668852, 0.030841381835560764, -0.18703481171909309,
    -0.027983769416859854, 0.6308807679298589, 0.7148465705529157, 0.2303778133088965,
])
# The matching high-pass filter: hi[j] = (-1)^(j+1) * lo[7-j].
DB4_HI = np.array([(-1.0) ** (j + 1) * DB4_LO[len(DB4_LO) - 1 - j] for j in range(len(DB4_LO))])

WAVELET_LEVELS = 7
# Names of the decomposition's bands, in the order the decomposition lists them.
BAND_NAMES = ["cA7"] + [f"cD{k}" for k in range(WAVELET_LEVELS, 0, -1)]
# Positions of the detail bands used as features: cD6, cD5, cD4, cD3, cD2.
FEATURE_BANDS = [2, 3, 4, 5, 6]

# Names of the nine statistics, in the stored order.
STAT_NAMES = ["mean", "std", "max", "min", "median", "energy", "entropy", "skewness", "kurtosis"]

# Length the filtered signal is zero-padded to before its Teager energy is taken.
TEAGER_PAD_LEN = 100


def steady_state(b: np.ndarray = BANDPASS_B) -> np.ndarray:
    """Initial delay-line state for a unit step, for a filter with no DC gain.

    A band-pass filter's output settles at zero for a constant input, so the
    direct-form-II-transposed state reduces to tail sums of the numerator.
    """
    return np.array([b[j + 1:].sum() for j in range(len(b) - 1)])


_ZI = steady_state()


def lfilter_rows(x: np.ndarray, z0: np.ndarray | None,
                 b: np.ndarray = BANDPASS_B, a: np.ndarray = BANDPASS_A) -> np.ndarray:
    """Run the IIR filter along axis 1 of ``x`` (direct form II transposed).

    ``z0`` is the initial state, shape (rows, len(b) - 1); ``None`` starts at rest.
    """
    rows, n = x.shape
    order = len(b) - 1
    if rows == 1 and order == 8:
        start = [0.0] * order if z0 is None else [float(v) for v in z0[0]]
        return np.array(_lfilter_one(x[0].tolist(), start, b.tolist(), a.tolist()))[None, :]
    z = np.zeros((rows, order)) if z0 is None else z0.astype(np.float64, copy=True)
    y = np.empty_like(x)
    b_mid, a_mid = b[1:-1], a[1:-1]
    for t in range(n):
        u = x[:, t]
        out = z[:, 0] + b[0] * u
        y[:, t] = out
        z[:, :-1] = z[:, 1:] + u[:, None] * b_mid - out[:, None] * a_mid
        z[:, -1] = u * b[-1] - out * a[-1]
    return y


def _lfilter_one(x: list, z: list, b: list, a: list) -> list:
    """One long signal through the order-8 recursion with scalar floats.

    The same operations in the same order as ``lfilter_rows``, so the result is
    bit-identical; for a single row it avoids NumPy's per-call overhead.
    """
    b0, b1, b2, b3, b4, b5, b6, b7, b8 = b
    _, a1, a2, a3, a4, a5, a6, a7, a8 = a
    z0, z1, z2, z3, z4, z5, z6, z7 = z
    out = []
    append = out.append
    for u in x:
        y = z0 + b0 * u
        append(y)
        z0 = z1 + u * b1 - y * a1
        z1 = z2 + u * b2 - y * a2
        z2 = z3 + u * b3 - y * a3
        z3 = z4 + u * b4 - y * a4
        z4 = z5 + u * b5 - y * a5
        z5 = z6 + u * b6 - y * a6
        z6 = z7 + u * b7 - y * a7
        z7 = u * b8 - y * a8
    return out


def odd_extend(x: np.ndarray, pad: int = PAD_LEN) -> np.ndarray:
    """Extend each row by ``pad`` samples at both ends, mirrored through the end values."""
    left = 2.0 * x[:, :1] - x[:, pad:0:-1]
    right = 2.0 * x[:, -1:] - x[:, -2:-(pad + 2):-1]
    return np.concatenate([left, x, right], axis=1)


def filtfilt_rows(x: np.ndarray) -> np.ndarray:
    """Zero-phase band-pass of each row: odd extension, forward pass, backward pass.

    Each pass starts from the steady state scaled by its first input. Rows must
    hold at least ``MIN_SIGNAL_LEN`` samples.
    """
    ext = odd_extend(np.asarray(x, dtype=np.float64))
    fwd = lfilter_rows(ext, _ZI[None, :] * ext[:, :1])
    rev = fwd[:, ::-1]
    bwd = lfilter_rows(rev, _ZI[None, :] * rev[:, :1])[:, ::-1]
    return np.ascontiguousarray(bwd[:, PAD_LEN:-PAD_LEN])


def _reflect_index(i: np.ndarray, n: int) -> np.ndarray:
    """Symmetric (edge-repeating) extension of indices into an array of length n."""
    m = np.mod(i, 2 * n)
    return np.where(m < n, m, 2 * n - 1 - m)


def dwt_rows(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One Daubechies-4 level: (approximation, detail), each floor((n+7)/2) long."""
    n = x.shape[1]
    taps = len(DB4_LO)
    out_len = (n + taps - 1) // 2
    k = np.arange(out_len)[:, None]
    j = np.arange(taps)[None, :]
    idx = _reflect_index(2 * k + 1 - j, n)
    approx = np.zeros((x.shape[0], out_len))
    detail = np.zeros((x.shape[0], out_len))
    for t in range(taps):
        cols = x[:, idx[:, t]]
        approx += DB4_LO[t] * cols
        detail += DB4_HI[t] * cols
    return approx, detail


def wavedec_rows(x: np.ndarray, levels: int = WAVELET_LEVELS) -> list[np.ndarray]:
    """Multilevel decomposition: [cA_levels, cD_levels, ..., cD1].

    All levels are always taken, even when the signal is shorter than the
    filter at the deeper levels.
    """
    details = []
    approx = np.asarray(x, dtype=np.float64)
    for _ in range(levels):
        approx, detail = dwt_rows(approx)
        details.append(detail)
    return [approx] + details[::-1]


def teager_rows(x: np.ndarray) -> np.ndarray:
    """Teager-Kaiser energy x[i]^2 - x[i-1]*x[i+1] at the interior points of each row."""
    return x[:, 1:-1] ** 2 - x[:, :-2] * x[:, 2:]


def pad_zero_rows(x: np.ndarray, length: int = TEAGER_PAD_LEN) -> np.ndarray:
    """Append zeros on the right of each row up to ``length`` columns."""
    short = length - x.shape[1]
    if short <= 0:
        return x
    return np.concatenate([x, np.zeros((x.shape[0], short))], axis=1)


def stats_rows(x: np.ndarray) -> np.ndarray:
    """The nine statistics of each row, shape (rows, 9); NaN where undefined.

    mean, population std, max, min, median, energy (sum of squares), Shannon
    entropy in nats of |x| / sum|x|, skewness m3/m2^1.5 and excess kurtosis
    m4/m2^2 - 3 without bias correction. Entropy is undefined when every value
    is zero; skewness and kurtosis when every value is equal.
    """
    x = np.asarray(x, dtype=np.float64)
    mean = x.mean(axis=1)
    dev = x - mean[:, None]
    m2 = np.mean(dev ** 2, axis=1)
    m3 = np.mean(dev ** 3, axis=1)
    m4 = np.mean(dev ** 4, axis=1)
    hi = x.max(axis=1)
    lo = x.min(axis=1)
    mag = np.abs(x)
    total = mag.sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        p = mag / total[:, None]
        plogp = np.where(p > 0, p * np.log(np.where(p > 0, p, 1.0)), 0.0)
        entropy = np.where(total > 0, -plogp.sum(axis=1), np.nan)
        flat = hi == lo
        skew = np.where(flat, np.nan, m3 / m2 ** 1.5)
        kurt = np.where(flat, np.nan, m4 / m2 ** 2 - 3.0)
    return np.column_stack([
        mean, np.sqrt(m2), hi, lo, np.median(x, axis=1), (x ** 2).sum(axis=1), entropy, skew, kurt,
    ])


def features_rows(x: np.ndarray) -> np.ndarray:
    """The 54 features of each row: filter, then statistics of cD6..cD2 and Teager energy."""
    filtered = filtfilt_rows(x)
    bands = wavedec_rows(filtered)
    blocks = [stats_rows(bands[pos]) for pos in FEATURE_BANDS]
    blocks.append(stats_rows(teager_rows(pad_zero_rows(filtered))))
    return np.concatenate(blocks, axis=1)
