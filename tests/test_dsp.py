"""Known answers and properties of the filter, wavelet, Teager and statistics kernels."""

import numpy as np
import pytest

from beatline.functions import dsp


def synthetic_beat():
    i = np.arange(200)
    return (np.maximum(0, 1200 - 150 * abs(i - 100)) + np.maximum(0, 300 - 10 * abs(i - 165))
            + (37 * i % 23) - 311) / 1000


# Statistics of cD6, cD5, cD4, cD3, cD2 and the Teager energy of the synthetic beat,
# worked out from the definitions of the filter, the transform and the statistics.
BEAT_FEATURES = [
    [-0.0190923, 0.535691, 0.953071, -1.04478, 0.000371339, 2.8733, 1.67265, 0.00812124, -0.146073],
    [-0.0946637, 0.414259, 0.57248, -1.29833, -0.00129502, 2.34744, 1.74662, -1.53846, 3.06685],
    [-0.0269136, 0.350174, 0.478232, -1.4029, -2.76421e-05, 2.34357, 1.50953, -2.96679, 9.84679],
    [0.000258322, 0.175706, 0.53464, -0.713338, 0.000277916, 0.957058, 1.67609, -0.951166, 9.22217],
    [-7.23557e-05, 0.0186014, 0.0582798, -0.101818, -2.31177e-05, 0.019031, 2.48452, -2.05409, 16.2665],
    [0.00307656, 0.0113568, 0.0696754, -0.000744748, 2.55977e-05, 0.0274117, 2.94728, 4.33643, 18.743],
]


def test_filtered_beat_known_points():
    y = dsp.filtfilt_rows(synthetic_beat()[None, :])[0]
    assert y[0] == pytest.approx(-0.109056, abs=1e-6)
    assert y[100] == pytest.approx(0.930113, abs=1e-6)
    assert y[199] == pytest.approx(0.066361, abs=1e-6)


def test_beat_features():
    got = dsp.features_rows(synthetic_beat()[None, :])[0]
    np.testing.assert_allclose(got, np.array(BEAT_FEATURES).ravel(), rtol=1e-5)


@pytest.mark.parametrize("n,lengths,teager", [
    (200, [103, 55, 31, 19, 13, 10, 8], 198),
    (64, [35, 21, 14, 10, 8, 7, 7], 98),
    (28, [17, 12, 9, 8, 7, 7, 7], 98),
])
def test_band_lengths(n, lengths, teager):
    x = np.random.default_rng(n).normal(size=(2, n))
    bands = dsp.wavedec_rows(dsp.filtfilt_rows(x))
    assert [b.shape[1] for b in bands[1:]][::-1] == lengths
    assert dsp.teager_rows(dsp.pad_zero_rows(x)).shape[1] == teager


def test_stats_known_answer():
    got = dsp.stats_rows(np.array([[1.0, 2.0, 3.0, 10.0]]))[0]
    np.testing.assert_allclose(got, [4, 3.535534, 10, 1, 2.5, 114, 1.040840, 1.018234, -0.7696], rtol=1e-5)


def test_stats_undefined_values():
    flat = dsp.stats_rows(np.array([[2.0, 2.0, 2.0]]))[0]
    zero = dsp.stats_rows(np.zeros((1, 5)))[0]
    assert np.isnan(flat[7]) and np.isnan(flat[8]) and not np.isnan(flat[6])
    assert np.isnan(zero[6]) and np.isnan(zero[7]) and np.isnan(zero[8])


def test_filter_is_linear_and_ignores_offsets():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(1, 300)), rng.normal(size=(1, 300))
    np.testing.assert_allclose(dsp.filtfilt_rows(2 * a + 3 * b),
                               2 * dsp.filtfilt_rows(a) + 3 * dsp.filtfilt_rows(b), atol=1e-6)
    # The filter is ill-conditioned (pole radius 0.9967): a constant survives as rounding noise.
    np.testing.assert_allclose(dsp.filtfilt_rows(a + 5.0), dsp.filtfilt_rows(a), atol=1e-6)


def test_gain_at_cut_offs():
    w = 2 * np.pi * np.array([0.5, 45.0, 10.0]) / 360.0
    z = np.exp(-1j * np.outer(w, np.arange(9)))
    gain = np.abs((z @ dsp.BANDPASS_B) / (z @ dsp.BANDPASS_A))
    np.testing.assert_allclose(gain, [2 ** -0.5, 2 ** -0.5, 1.0], atol=1e-3)


def test_detail_bands_vanish_on_a_cubic():
    t = np.arange(400, dtype=float)
    x = (1e-6 * t ** 3 - 1e-3 * t ** 2 + t)[None, :]
    _, detail = dsp.dwt_rows(x)
    assert np.abs(detail[0, 10:-10]).max() < 1e-6 * np.abs(x).max()


def test_teager_of_a_sine():
    i = np.arange(100)
    amp, w = 2.0, 0.3
    got = dsp.teager_rows((amp * np.sin(w * i))[None, :])[0]
    np.testing.assert_allclose(got, amp ** 2 * np.sin(w) ** 2, atol=1e-12)


def test_single_row_path_is_bit_identical():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(3, 500))
    together = dsp.filtfilt_rows(x)
    one_by_one = np.vstack([dsp.filtfilt_rows(x[i:i + 1]) for i in range(3)])
    assert np.array_equal(together, one_by_one)
