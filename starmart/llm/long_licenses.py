"""Full texts of the long licences, keyed by SPDX identifier.

The files in ``license_texts`` are verbatim copies. The AGPL, NonCommercial and NoDerivatives
licences are reconstructed from the most similar licences, as which they would otherwise be
misclassified. The reconstructed texts are for matching only and are not authoritative copies.
"""

import re
from importlib.resources import files

_VERBATIM_LICENSES = [
    "Apache-2.0",
    "CC-BY-4.0",
    "CC-BY-SA-4.0",
    "CC0-1.0",
    "GPL-1.0",
    "GPL-2.0",
    "GPL-3.0",
    "LGPL-2.0",
    "LGPL-2.1",
    "LGPL-3.0",
    "MPL-2.0",
]

# Each key is replaced with its value, in order. " ... " is a wildcard for the text in between.
_AFFERO_EDITS = {
    "GNU GENERAL PUBLIC LICENSE ... June": """
        GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November""",
    "GNU General Public License": "GNU Affero General Public License",
    "software and other kinds of works.": """
        software and other kinds of works, specifically designed to ensure cooperation with the
        community in the case of network server software.""",
    "By contrast, ... is intended": "By contrast, our General Public Licenses are intended",
    "We, the Free Software Foundation, ... your programs, too.": "",
    "To protect your rights, ... render the program non-free.": """
        Developers that use our General Public Licenses protect your rights with two steps: (1)
        assert copyright on the software, and (2) offer you this License which gives you legal
        permission to copy, distribute and/or modify the software.

        A secondary benefit of defending all users' freedom is that improvements made in alternate
        versions of the program, if they receive widespread use, become available for other
        developers to incorporate. Many developers of free software are heartened and encouraged by
        the resulting cooperation. However, in the case of software used on network servers, this
        result may fail to come about. The GNU General Public License permits making a modified
        version and letting the public access it on a server without ever releasing its source code
        to the public.

        The GNU Affero General Public License is designed specifically to ensure that, in such
        cases, the modified source code becomes available to the community. It requires the operator
        of a network server to provide the source code of the modified version running there to the
        users of that server. Therefore, public use of a modified version, on a publicly accessible
        server, gives the public access to the source code of the modified version.

        An older license, called the Affero General Public License and published by Affero, was
        designed to accomplish similar goals. This is a different license, not a version of the
        Affero GPL, but Affero has released a new version of the Affero GPL which permits
        relicensing under this license.""",
    "13. Use with ... the combination as such.": """
        13. Remote Network Interaction; Use with the GNU General Public License.

        Notwithstanding any other provision of this License, if you modify the Program, your
        modified version must prominently offer all users interacting with it remotely through a
        computer network (if your version supports such interaction) an opportunity to receive the
        Corresponding Source of your version by providing access to the Corresponding Source from a
        network server at no charge, through some standard or customary means of facilitating
        copying of software. This Corresponding Source shall include the Corresponding Source for
        any work covered by version 3 of the GNU General Public License that is incorporated
        pursuant to the following paragraph.

        Notwithstanding any other provision of this License, you have permission to link or combine
        any covered work with a work licensed under version 3 of the GNU General Public License into
        a single combined work, and to convey the resulting work. The terms of this License will
        continue to apply to the part which is the covered work, but the work with which it is
        combined will remain governed by version 3 of the GNU General Public License.""",
    'If the program does terminal interaction, ... "about box".': """
        If your software can interact with users remotely through a computer network, you should
        also make sure that it provides a way for users to get its source. For example, if your
        program is a web application, its interface could display a "Source" link that leads users
        to an archive of the code. There are many ways you could offer source, and different
        solutions will be better for different programs; see section 13 for the specific
        requirements.""",
    "follow the GNU GPL": "follow the GNU AGPL",
    "The GNU Affero General Public License does not permit ... why-not-lgpl.html>.": "",
}

_NON_COMMERCIAL_EDITS = {
    "in whole or in part; and": "in whole or in part, for NonCommercial purposes only; and",
    "and Share Adapted Material.": "and Share Adapted Material for NonCommercial purposes only.",
    "granting rights under this Public License.": """
        granting rights under this Public License. NonCommercial means not primarily intended for or
        directed towards commercial advantage or monetary compensation. For purposes of this Public
        License, the exchange of the Licensed Material for other material subject to Copyright and
        Similar Rights by digital file-sharing or similar means is NonCommercial provided there is
        no payment of monetary compensation in connection with the exchange.""",
    "collect such royalties.": """
        collect such royalties, including when the Licensed Material is used other than for
        NonCommercial purposes.""",
    "contents of the database;": "contents of the database for NonCommercial purposes only;",
}

_NO_DERIVATIVES_EDITS = {
    "b. Adapter's License means ... of this Public License.": "",
    "produce, reproduce, and Share Adapted": "produce and reproduce, but not Share, Adapted",
    "Licensed Material (including in modified form),": "Licensed Material,",
    "hyperlink to, this Public License.": """
        hyperlink to, this Public License. For the avoidance of doubt, You do not have permission
        under this Public License to Share Adapted Material.""",
    "4. If You Share Adapted Material ... with this Public License.": "",
    "; b. if You include": ", provided You do not Share Adapted Material; b. if You include",
}


def load_full_texts() -> dict[str, str]:
    """Return the full text of each long licence, keyed by SPDX identifier."""
    license_dir = files(__package__) / "license_texts"
    texts = {
        name: (license_dir / f"{name}.txt").read_text(encoding="utf-8")
        for name in _VERBATIM_LICENSES
    }
    cc_by = texts["CC-BY-4.0"]
    cc_by_sa = texts["CC-BY-SA-4.0"]
    return texts | {
        "AGPL-3.0": _apply_edits(texts["GPL-3.0"], _AFFERO_EDITS),
        "CC-BY-NC-4.0": _apply_edits(
            cc_by,
            {"Attribution 4.0": "Attribution-NonCommercial 4.0"}
            | _NON_COMMERCIAL_EDITS,
        ),
        "CC-BY-NC-ND-4.0": _apply_edits(
            _apply_edits(cc_by, _NON_COMMERCIAL_EDITS),
            {"Attribution 4.0": "Attribution-NonCommercial-NoDerivatives 4.0"}
            | _NO_DERIVATIVES_EDITS,
        ),
        "CC-BY-NC-SA-4.0": _apply_edits(
            _apply_edits(cc_by_sa, _NON_COMMERCIAL_EDITS),
            {
                "Attribution-ShareAlike": "Attribution-NonCommercial-ShareAlike",
                "Attribution and ShareAlike": "Attribution, NonCommercial, and ShareAlike",
            },
        ),
        "CC-BY-ND-4.0": _apply_edits(
            cc_by,
            {"Attribution 4.0": "Attribution-NoDerivatives 4.0"}
            | _NO_DERIVATIVES_EDITS,
        ),
    }


def _apply_edits(text: str, edits: dict[str, str]) -> str:
    text = " ".join(text.split())
    for passage, replacement in edits.items():
        pattern = " .*?".join(map(re.escape, passage.split(" ... ")))
        text, count = re.subn(pattern, " ".join(replacement.split()), text)
        if not count:
            raise ValueError(f"The licence text lacks this passage: {passage}")
    return text
