"""License notices to look for: the license, its words, and the phrases that tell it from its relatives."""

from __future__ import annotations

import re
from pathlib import Path

Notice = tuple[str, str, tuple[str, ...]]

# What only this license, or a longer one built on it, says.  The texts are in license_texts.
TEXTS = {
    "0BSD": "with or without fee is hereby granted. THE SOFTWARE IS PROVIDED",
    "Apache-2.0": "Apache License Version 2.0",
    "BSD-2-Clause": "Redistributions in binary form must reproduce the above copyright notice",
    "BSD-3-Clause": "used to endorse or promote products derived from this software",
    "BSD-4-Clause": "All advertising materials mentioning features or use of this software must display",
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3",
    "GPL-1.0": "GNU General Public License Version 1",
    "GPL-2.0": "GNU General Public License Version 2",
    "GPL-3.0": "GNU General Public License Version 3",
    "ISC": "provided that the above copyright notice and this permission notice appear in all copies",
    "LGPL-2.0": "GNU Library General Public License Version 2",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License Version 3",
    "MIT": "The above copyright notice and this permission notice shall be included",
    "MIT-0": "to whom the Software is furnished to do so. THE SOFTWARE IS PROVIDED",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "X11": "Except as contained in this notice, the name of",
    "Zlib": "This notice may not be removed or altered from any source distribution",
}

# Names that stand for one license.  "BSD License" or "GNU GPL" alone could be several, so they are not here.
NAMES = {
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License", "0BSD License"],
    "Apache-1.1": ["Apache License, Version 1.1", "Apache License 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSD-4-Clause": ["BSD 4-Clause License", "4-Clause BSD License", "Original BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0", "Creative Commons Zero v1.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "MIT-0": ["MIT No Attribution License", "MIT-0 License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "Mozilla Public License, v. 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"],
    "Unlicense": ["Unlicense"],
    "X11": ["X11 License"],
    "Zlib": ["zlib License"],
}
GNU = {
    "GPL": ("GNU General Public License", ("1", "2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
    "GFDL": ("GNU Free Documentation License", ("1.1", "1.2", "1.3")),
}
CREATIVE_COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
    "BY-NC": ["Attribution-NonCommercial"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}


def _gnu(short: str, name: str, version: str) -> list[Notice]:
    """Notices of one version of a GNU license, with the headers that its source files carry."""
    license = f"{short}-{version if '.' in version else version + '.0'}"
    found = []
    for full in (name, f"GNU {short}", short):
        names = [f"{full}, version {version}", f"{full} v{version}", f"{full} {version}", f"version {version} of the {full}"]
        found += [x for n in names for x in _named(license, n)]
    found += _named(license, f"{short}v{version}")
    found.append((license, f"This work is licensed under the {name}, version {version}.", (f"{name} version {version}",)))
    header = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    found.append((license, f"{header} {name} as published by the Free Software Foundation, either version {version} of the License",
                  (name, f"version {version}")))
    found.append((license, f"{header} {name} version {version} as published by the Free Software Foundation", (f"{name} version {version}",)))
    return found


def _named(license: str, name: str) -> list[Notice]:
    return [(license, f"{verb} under {article}{name}", (name,)) for verb in ("Licensed", "Released", "Distributed") for article in ("", "the ")]


def all_notices() -> list[Notice]:
    """Whole license texts, and short notices that name a license."""
    texts = {name: (Path(__file__).parent / "license_texts" / f"{name}.txt").read_text(encoding="utf-8") for name in TEXTS}
    found = [(name, texts[name], (key,)) for name, key in TEXTS.items()]
    # The Affero license is this text with the two names exchanged, and a section on network use.
    affero = re.sub(r"GNU (Affero )?General", lambda m: "GNU General" if m[1] else "GNU Affero General", texts["GPL-3.0"], flags=re.IGNORECASE)
    found.append(("AGPL-3.0", affero, ("GNU Affero General Public License Version 3",)))
    for license, names in NAMES.items():
        found += [x for name in names for x in _named(license, name)]
    for short, (name, versions) in GNU.items():
        found += [x for version in versions for x in _gnu(short, name, version)]
    found += _gnu("LGPL", "GNU Library General Public License", "2")
    found.append(("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ("Mozilla Public License v 2.0",)))
    for short, names in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            license = f"CC-{short}-{version}"
            found += _named(license, f"CC {short} {version}")
            for name in names:
                key = f"Creative Commons {name} {version}"
                found += [*_named(license, key), (license, f"This work is licensed under a {key} International License.", (key,))]
    for license in sorted({x[0] for x in found}):
        tag = f"SPDX-License-Identifier: {license}"
        found.append((license, tag, (tag,)))
    return found
