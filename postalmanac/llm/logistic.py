"""L2-regularised logistic regression on a feature matrix of bounded size."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit coefficients by minimising weighted logistic loss with backtracking Newton steps."""

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        log_loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + ridge / 2 * coefficients @ coefficients

    beta = np.zeros(features.shape[1])
    for _ in range(100):
        probs = sigmoid(features @ beta)
        gradient = features.T @ (sample_weights * (probs - targets)) + ridge * beta
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(beta)), gradient)
        if gradient @ step < 1e-9:
            break
        while compute_loss(beta - step) > compute_loss(beta):
            step /= 2
        beta -= step
    return beta
