"""Text templates for common license declarations, keyed by SPDX identifier."""

from __future__ import annotations

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# License names as they appear in one-line notices such as "Released under the MIT License".
LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "Unlicense": ["Unlicense"],
}
GNU_FAMILIES = {
    "GPL": ("General Public License", ["2", "3"]),
    "LGPL": ("Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("Affero General Public License", ["3"]),
}
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Verbatim grant clauses of the permissive licenses, and the standard file headers.
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. 2.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.""",
    "BSD-2-Clause": _BSD_CLAUSES,
    "BSD-3-Clause": f"""{_BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of
its contributors may be used to endorse or promote products derived from this software without
specific prior written permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC0-1.0": "CC0 1.0 Universal",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
GNU {name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""


def standard_templates() -> list[tuple[str, str]]:
    """Return (license, text) pairs for full grants, one-line notices and SPDX tags."""
    templates = [*LICENSE_TEXTS.items(), ("CC0-1.0", "under CC0 1.0")]
    aliases_by_license = {
        license_: list(aliases) for license_, aliases in LICENSE_NAMES.items()
    }
    for family, (name, versions) in GNU_FAMILIES.items():
        for version in versions:
            base_id = f"{family}-{float(version)}"
            aliases = [f"GNU {name}, version {version}", f"{family}v{version}"]
            aliases_by_license[f"{base_id}-only"] = aliases
            aliases_by_license[f"{base_id}-or-later"] = [
                f"{alias} or later" for alias in aliases
            ]
            templates.append(
                (f"{base_id}-or-later", _GNU_HEADER.format(name=name, version=version))
            )
    for license_, aliases in aliases_by_license.items():
        for prefix in "under the", "under the terms of the":
            templates += [(license_, f"{prefix} {alias}") for alias in aliases]
    for code, terms in CREATIVE_COMMONS_TERMS.items():
        for version in "3.0", "4.0":
            notices = (
                f"under CC {code} {version}",
                f"Creative Commons {terms} {version}",
            )
            templates += [(f"CC-{code}-{version}", notice) for notice in notices]
    spdx_ids = sorted({license_ for license_, _ in templates} - {ALL_RIGHTS_RESERVED})
    return templates + [
        (license_, f"SPDX-License-Identifier: {license_}") for license_ in spdx_ids
    ]
