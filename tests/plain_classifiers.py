"""Classifiers in NumPy alone, for comparison."""

from collections import Counter

import numpy as np


def nearest_neighbours(train, labels, test, k=7):
    out = []
    for row in test:
        distances = np.sqrt(((train - row) ** 2).sum(axis=1))
        votes = Counter(labels[distances <= np.sort(distances)[k - 1]].tolist())
        out.append(min(votes, key=lambda label: (-votes[label], label)))
    return np.array(out)


def bayes(train, labels, test):
    names, scores = np.unique(labels), []
    for name in names:
        own = train[labels == name]
        mean, deviation = own.mean(axis=0), own.std(axis=0, ddof=1) if len(own) > 1 else np.zeros(train.shape[1])
        constant = deviation == 0
        safe = np.where(constant, 1, deviation)
        density = np.exp(-((test - mean) / safe) ** 2 / 2) / np.sqrt(2 * np.pi) / safe
        density = np.where(constant, np.where(test == mean, 1, 0.001), density)
        scores.append(np.log(len(own) / len(train)) + np.log(np.maximum(density, 0.001)).sum(axis=1))
    return names[np.argmax(scores, axis=0)]
