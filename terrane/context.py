"""Session context: who is asking, for which tenant, in which environment.

A Context is an immutable argument passed to every governed job; nothing is
read from global state.  Its fields become literals in the plan, so Catalyst
folds role and environment switches away before execution.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Role that sees every tenant's rows unmasked.
ADMIN = "admin"
# Roles that read plain values; every other role is masked.
PRIVILEGED_ROLES = frozenset({ADMIN, "owner"})


@dataclass(frozen=True)
class Context:
    """Who runs a job: role, tenant (or project) and environment.

    tenant_id None means no tenant is set, which grants no rows to a
    non-admin role.
    """

    role: str = "developer"
    tenant_id: str | None = None
    environment: str | None = None
    privileged_roles: frozenset = field(default=PRIVILEGED_ROLES)

    @property
    def is_admin(self) -> bool:
        return self.role == ADMIN

    @property
    def is_masked(self) -> bool:
        return self.role not in self.privileged_roles

    def with_tenant(self, tenant_id: str | None) -> "Context":
        return replace(self, tenant_id=tenant_id)
