"""The gateway's per-address session rules, as one step function over ordered messages.

Acceptance depends on the open session and expiry depends on acceptance, so verdicts are
a true recurrence per address. ``AddressState.step`` applies one message; the streams of
sessions and of verdict counts drive it. ``sessions.session_verdicts`` states the same rules
as column expressions.

Rules, per address, in ``(received_at, seq)`` order:

* Before each row, an open session whose last activity is more than 30 s earlier expires;
  exactly 30 s keeps it.
* Inbound without a session: a valid handshake opens one ('opened'; its seq is the
  session id and its sender the node); anything else is 'no_session'.
* Inbound in a session: a frame of 9 bytes or fewer is 'short'; else a nonce not above
  the highest accepted nonce is 'stale'; else an invalid or undecodable frame, or a
  second handshake, is 'error'; else 'accepted', which raises the highest nonce and
  refreshes the session's last activity.
* Outbound rows are 'sent' within a session, else 'unsent'.

Times are microseconds since the epoch. Nonces arrive as signed 64-bit keys ordered like
the unsigned values (``nonce - 2**63``), with a separate presence flag.
"""

from __future__ import annotations

from dataclasses import dataclass

SESSION_TIMEOUT_US = 30_000_000
SHORT_FRAME_BYTES = 9

OPENED = "opened"
ACCEPTED = "accepted"
STALE = "stale"
ERROR = "error"
SHORT = "short"
NO_SESSION = "no_session"
SENT = "sent"
UNSENT = "unsent"
VERDICTS = (OPENED, ACCEPTED, STALE, ERROR, SHORT, NO_SESSION, SENT, UNSENT)


@dataclass
class AddressState:
    """Open-session state of one address (``session_id is None`` when none is open)."""

    session_id: int | None = None
    node_id: int | None = None
    connected_at: int = 0
    last_active: int = 0
    highest_nonce: int | None = None

    def expire_before(self, t_us: int) -> bool:
        """Close the session if it has been silent more than 30 s; True if it closed."""
        if self.session_id is not None and t_us - self.last_active > SESSION_TIMEOUT_US:
            self.session_id = None
            self.node_id = None
            self.highest_nonce = None
            return True
        return False

    def step(self, t_us: int, seq: int, inbound: bool, kind: str | None, frame_len: int,
             has_nonce: bool, nonce_key: int, valid: bool, sender_id: int | None) -> str:
        """Apply one message and return its verdict; the session, if any, is ``self``."""
        self.expire_before(t_us)
        if not inbound:
            return SENT if self.session_id is not None else UNSENT
        if self.session_id is None:
            if kind == "handshake" and valid:
                self.session_id = seq
                self.node_id = sender_id
                self.connected_at = t_us
                self.last_active = t_us
                self.highest_nonce = None
                return OPENED
            return NO_SESSION
        if frame_len <= SHORT_FRAME_BYTES:
            return SHORT
        if has_nonce and self.highest_nonce is not None and nonce_key <= self.highest_nonce:
            return STALE
        if not valid or kind is None or kind == "handshake":
            return ERROR
        if has_nonce:
            self.highest_nonce = nonce_key
        self.last_active = t_us
        return ACCEPTED
