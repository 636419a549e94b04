"""Multi-hop routing of batched counts from many blocks to many shards.

A direct shuffle from a million blocks to a million shards would leave one entry per batch. With more than `FAN_OUT`
shards, counts are therefore routed in several hops, each of which narrows the shard range and pre-aggregates its input.
This keeps batches large at any scale, and no task receives a hot key from more than about `FAN_OUT` senders.
"""

from math import ceil

import numpy as np

FAN_OUT = 1024


def compute_hop_spans(num_shards: int) -> list[int]:
    """Return the number of shards that a relay covers at each hop. The last hop targets individual shards."""
    num_hops = 1
    while FAN_OUT**num_hops < num_shards:
        num_hops += 1
    return [
        ceil(num_shards ** (1 / num_hops)) ** remaining_hops
        for remaining_hops in reversed(range(num_hops))
    ]


def route_to_next_hop(target_shards: np.ndarray, sender: int, span: int) -> np.ndarray:
    """Return the next hop for each target shard, chosen by `sender` among the `span` relays that share its range."""
    return target_shards.astype(np.int64) // span * span + sender % span
